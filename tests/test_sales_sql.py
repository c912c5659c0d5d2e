"""Sales jobs against DuckDB statements of the same rules over the response log."""

from __future__ import annotations

import pytest

from table_folders import data_dir
from oracle import assert_same
from salesflow.plans import load_jobs, sales_jobs, sales_sql, stream_jobs

BATCH = {
    "daily_sales_totals": sales_jobs.daily_sales_totals,
    "sales_by_product_day": sales_jobs.sales_by_product_day,
    "duplicate_sales_records": sales_jobs.duplicate_sales_records,
    "purchase_date_mismatch": sales_jobs.purchase_date_mismatch,
    "top_clients_by_spend": sales_jobs.top_clients_by_spend,
    "client_first_last_purchase": sales_jobs.client_first_last_purchase,
    "sales_running_total_by_shop": sales_jobs.sales_running_total_by_shop,
    "shop_day_sales_rollup": sales_jobs.shop_day_sales_rollup,
    "product_week_cube": sales_jobs.product_week_cube,
    "product_pairs_same_basket": sales_jobs.product_pairs_same_basket,
    "extract_day_status": sales_jobs.extract_day_status,
    "sales_day_upsert": load_jobs.sales_day_upsert,
    "sales_api_extract": load_jobs.sales_api_extract,
    "daily_sales_load": load_jobs.daily_sales_load,
    "sales_backfill": load_jobs.sales_backfill,
    "sales_full_refresh": load_jobs.sales_full_refresh,
    "raw_zone_replay": load_jobs.raw_zone_replay,
    "refetch_changes": sales_jobs.refetch_changes,
    "late_landing_days": sales_jobs.late_landing_days,
    "sales_restatement_history": sales_jobs.sales_restatement_history,
    "sales_page_quarantine": load_jobs.sales_page_quarantine,
}
STREAMS = {
    "incremental_sales_stage": stream_jobs.incremental_sales_stage,
    "sales_stream_day_totals": stream_jobs.sales_stream_day_totals,
    "sales_log_dedup_stream": stream_jobs.sales_log_dedup_stream,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(BATCH))
def test_batch_job_matches_sql(spark, name, scale):
    folder = data_dir(scale)
    assert_same(BATCH[name](spark, folder), folder, getattr(sales_sql, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", sorted(STREAMS))
def test_stream_job_matches_sql(spark, name):
    folder = data_dir("sf0.01")
    assert_same(STREAMS[name](spark, folder), folder, getattr(sales_sql, name.upper() + "_SQL"))
