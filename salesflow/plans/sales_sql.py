"""Reference SQL (DuckDB) for the sales jobs, stated directly over the response log.

``STAGING_CTES`` restates the extraction and conformance rules with DuckDB's
JSON functions; each constant below selects one job's result from it. The
tests compare the Spark jobs with these statements.
"""

from __future__ import annotations

from salesflow.plans import sales_reports as sr

STAGING_CTES = """
fin AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY run_id, page ORDER BY attempt DESC) AS rn FROM sales_pages) WHERE rn = 1),
pg AS (
  SELECT *, http_status = 200 AS is200,
         COALESCE(http_status = 200 AND body IS NOT NULL AND json_valid(body), FALSE) AS parses,
         CASE WHEN http_status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'ARRAY'
              THEN json_array_length(body) END AS n
  FROM fin),
el AS (
  SELECT run_id, page, UNNEST(range(0, n::BIGINT)) AS position, UNNEST(from_json(body, '["JSON"]')) AS e
  FROM pg WHERE n > 0),
el_ok AS (
  SELECT *, COALESCE(
      json_type(e) = 'OBJECT'
      AND json_type(e, '$.client') = 'VARCHAR' AND json_type(e, '$.purchase_date') = 'VARCHAR'
      AND json_type(e, '$.product') = 'VARCHAR' AND json_type(e, '$.price') IN ('BIGINT', 'UBIGINT')
      AND TRY_CAST(json_extract_string(e, '$.price') AS HUGEINT) BETWEEN -2147483648 AND 2147483647, FALSE) AS ok
  FROM el),
page_ok AS (SELECT run_id, page, BOOL_AND(ok) AS all_ok FROM el_ok GROUP BY 1, 2),
facts AS (
  SELECT pg.*, COALESCE(pg.n IS NOT NULL AND (pg.n = 0 OR page_ok.all_ok), FALSE) AS conforms
  FROM pg LEFT JOIN page_ok ON page_ok.run_id = pg.run_id AND page_ok.page = pg.page),
agg AS (
  SELECT shop_id, ds, run_id,
         MAX(CASE WHEN page = 1 THEN http_status END) AS p1,
         MIN(CASE WHEN NOT is200 THEN page::BIGINT * 1000 + http_status END) AS fail,
         SUM(CASE WHEN is200 THEN 1 ELSE 0 END) AS n200,
         MAX(CASE WHEN is200 THEN page END) AS max200,
         SUM(CASE WHEN is200 AND NOT parses THEN 1 ELSE 0 END) AS unparsed,
         SUM(CASE WHEN is200 AND NOT conforms THEN 1 ELSE 0 END) AS nonconforming,
         SUM(CASE WHEN is200 AND n IS NOT NULL THEN n END) AS recs
  FROM facts GROUP BY 1, 2, 3),
verdicts AS (
  SELECT shop_id, ds, run_id, recs,
         COALESCE(fail % 1000 = 404 AND fail // 1000 - 1 >= 1 AND n200 = fail // 1000 - 1
                  AND COALESCE(max200, 0) <= fail // 1000 - 1 AND unparsed = 0, FALSE) AS ok,
         fail, p1, unparsed, nonconforming
  FROM agg),
runs AS (
  SELECT *,
         CASE WHEN ok THEN 'ok' WHEN p1 = 404 THEN 'no_data' WHEN unparsed > 0 THEN 'bad_json'
              WHEN fail IS NOT NULL THEN 'failed_' || CAST(fail % 1000 AS VARCHAR) ELSE 'failed_incomplete' END AS status,
         CASE WHEN ok THEN fail // 1000 - 1 ELSE 0 END AS pages,
         ok AND nonconforming = 0 AS conforming,
         MAX(run_id) OVER (PARTITION BY shop_id, ds) AS latest,
         COUNT(*) OVER (PARTITION BY shop_id, ds) AS runs
  FROM verdicts),
staged_runs AS (SELECT run_id FROM runs WHERE run_id = latest AND conforming),
newest_good AS (
  SELECT run_id FROM (
    SELECT run_id, ROW_NUMBER() OVER (PARTITION BY shop_id, ds ORDER BY run_id DESC) AS k FROM runs WHERE conforming)
  WHERE k = 1),
records AS (
  SELECT f.shop_id, f.ds, f.page, e.position::INTEGER AS position, f.run_id,
         json_extract_string(e.e, '$.client') AS client,
         json_extract_string(e.e, '$.purchase_date') AS purchase_date,
         json_extract_string(e.e, '$.product') AS product,
         TRY_CAST(json_extract_string(e.e, '$.price') AS INTEGER) AS price
  FROM el_ok e JOIN fin f ON f.run_id = e.run_id AND f.page = e.page),
staged AS (
  SELECT shop_id, ds, page, position, client, purchase_date, product, price
  FROM records WHERE run_id IN (SELECT run_id FROM staged_runs))
"""


def _over_staged(report_sql: str) -> str:
    """A report written over a ``staged`` table, restated over the response log."""
    body = report_sql.strip()
    if body.upper().startswith("WITH "):
        return f"WITH {STAGING_CTES}, {body[5:]}"
    return f"WITH {STAGING_CTES} {body}"


STAGED_RECORDS_SQL = f"WITH {STAGING_CTES} SELECT * FROM staged"

SALES_FULL_REFRESH_SQL = STAGED_RECORDS_SQL
RAW_ZONE_REPLAY_SQL = STAGED_RECORDS_SQL
INCREMENTAL_SALES_STAGE_SQL = STAGED_RECORDS_SQL
SALES_BACKFILL_SQL = f"WITH {STAGING_CTES} SELECT * FROM staged WHERE ds BETWEEN DATE '2024-03-01' AND DATE '2024-04-30'"
DAILY_SALES_LOAD_SQL = f"WITH {STAGING_CTES} SELECT * FROM staged WHERE ds = DATE '2024-03-15'"

SALES_DAY_UPSERT_SQL = f"""WITH {STAGING_CTES}
SELECT shop_id, ds, page, position, run_id, client, purchase_date, product, price
FROM records WHERE run_id IN (SELECT run_id FROM newest_good)"""

EXTRACT_DAY_STATUS_SQL = f"""WITH {STAGING_CTES}
SELECT shop_id, ds, run_id, status, pages::INTEGER AS pages,
       CASE WHEN ok THEN COALESCE(recs, 0) END::BIGINT AS records, runs::INTEGER AS runs
FROM runs WHERE run_id = latest"""

SALES_API_EXTRACT_SQL = f"""WITH {STAGING_CTES}
SELECT f.shop_id, f.ds, f.page, f.body
FROM fin f JOIN runs r ON r.run_id = f.run_id
WHERE r.run_id = r.latest AND r.ok AND f.http_status = 200"""

SALES_STREAM_DAY_TOTALS_SQL = f"""WITH {STAGING_CTES}
SELECT ds, COUNT(*)::BIGINT AS records, SUM(price)::BIGINT AS price_total FROM staged GROUP BY ds"""

SALES_LOG_DEDUP_STREAM_SQL = """
SELECT DISTINCT ON (run_id, page, attempt) shop_id, ds, page, attempt, http_status, fetched_at, body, run_id
FROM sales_pages
"""

DAILY_SALES_TOTALS_SQL = _over_staged(sr.DAILY_SALES_TOTALS_SQL)
SALES_BY_PRODUCT_DAY_SQL = _over_staged(sr.SALES_BY_PRODUCT_DAY_SQL)
DUPLICATE_SALES_RECORDS_SQL = _over_staged(sr.DUPLICATE_SALES_RECORDS_SQL)
PURCHASE_DATE_MISMATCH_SQL = _over_staged(sr.PURCHASE_DATE_MISMATCH_SQL)
TOP_CLIENTS_BY_SPEND_SQL = _over_staged(sr.TOP_CLIENTS_BY_SPEND_SQL)
CLIENT_FIRST_LAST_PURCHASE_SQL = _over_staged(sr.CLIENT_FIRST_LAST_PURCHASE_SQL)
SALES_RUNNING_TOTAL_BY_SHOP_SQL = _over_staged(sr.SALES_RUNNING_TOTAL_BY_SHOP_SQL)
SHOP_DAY_SALES_ROLLUP_SQL = _over_staged(sr.SHOP_DAY_SALES_ROLLUP_SQL)
PRODUCT_WEEK_CUBE_SQL = _over_staged(sr.PRODUCT_WEEK_CUBE_SQL)
PRODUCT_PAIRS_SAME_BASKET_SQL = _over_staged(sr.PRODUCT_PAIRS_SAME_BASKET_SQL)


# DuckDB test that a JSON element ``e`` is a conforming sales record
ELEMENT_OK_SQL = """COALESCE(
      json_type(e) = 'OBJECT'
      AND json_type(e, '$.client') = 'VARCHAR' AND json_type(e, '$.purchase_date') = 'VARCHAR'
      AND json_type(e, '$.product') = 'VARCHAR' AND json_type(e, '$.price') IN ('BIGINT', 'UBIGINT')
      AND TRY_CAST(json_extract_string(e, '$.price') AS HUGEINT) BETWEEN -2147483648 AND 2147483647, FALSE)"""

REFETCH_CHANGES_SQL = f"""WITH {STAGING_CTES},
good AS (SELECT shop_id, ds, run_id FROM runs WHERE conforming),
tot AS (SELECT run_id, COUNT(*) AS records, SUM(price) AS price_total FROM records
        WHERE run_id IN (SELECT run_id FROM good) GROUP BY 1),
g AS (SELECT good.*, COALESCE(tot.records, 0)::BIGINT AS records, COALESCE(tot.price_total, 0)::BIGINT AS price_total
      FROM good LEFT JOIN tot ON tot.run_id = good.run_id),
l AS (SELECT *, LAG(run_id) OVER w AS prev_run_id, LAG(records) OVER w AS pr, LAG(price_total) OVER w AS pp
      FROM g WINDOW w AS (PARTITION BY shop_id, ds ORDER BY run_id))
SELECT shop_id, ds, run_id, prev_run_id, records, price_total,
       (records - pr)::BIGINT AS records_delta, (price_total - pp)::BIGINT AS price_delta
FROM l WHERE prev_run_id IS NOT NULL"""

LATE_LANDING_DAYS_SQL = f"""WITH {STAGING_CTES},
first_ok AS (SELECT shop_id, ds, MIN(run_id) AS run_id FROM runs WHERE ok GROUP BY 1, 2),
started AS (SELECT run_id, MIN(fetched_at) AS first_ok_at FROM sales_pages GROUP BY 1),
lagged AS (
  SELECT f.shop_id, f.ds, s.first_ok_at,
         FLOOR((epoch_us(s.first_ok_at) - epoch_us(f.ds::TIMESTAMP)) / 86400000000.0)::INTEGER AS lag_days
  FROM first_ok f JOIN started s ON s.run_id = f.run_id)
SELECT * FROM lagged WHERE lag_days >= 2"""

_FIELD_CHECKS = [
    ("client", "VARCHAR"), ("purchase_date", "VARCHAR"), ("product", "VARCHAR"), ("price", "INT"),
]


def _problem_case(column: str) -> str:
    """CASE chain giving the first problem's reason (``column='reason'``) or field."""
    parts = ["CASE WHEN json_type(e) IS DISTINCT FROM 'OBJECT' THEN " + ("'not_object'" if column == "reason" else "NULL")]
    for name, kind in _FIELD_CHECKS:
        path = f"'$.{name}'"
        value = (lambda r: f"'{r}'") if column == "reason" else (lambda r, n=name: f"'{n}'")
        parts.append(f"WHEN json_type(e, {path}) IS NULL THEN {value('missing_field')}")
        parts.append(f"WHEN json_type(e, {path}) = 'NULL' THEN {value('null_field')}")
        if kind == "VARCHAR":
            parts.append(f"WHEN json_type(e, {path}) <> 'VARCHAR' THEN {value('wrong_type')}")
        else:
            parts.append(f"WHEN json_type(e, {path}) NOT IN ('BIGINT', 'UBIGINT') THEN {value('wrong_type')}")
            parts.append(
                f"WHEN TRY_CAST(json_extract_string(e, {path}) AS HUGEINT) NOT BETWEEN -2147483648 AND 2147483647 "
                f"THEN {value('out_of_range')}"
            )
    return " ".join(parts) + " END"


SALES_PAGE_QUARANTINE_SQL = f"""WITH {STAGING_CTES},
landed AS (SELECT p.* FROM pg p JOIN runs r ON r.run_id = p.run_id
           WHERE r.run_id = r.latest AND r.ok AND p.http_status = 200),
not_arr AS (SELECT shop_id, ds, page, NULL::INTEGER AS position, 'not_array' AS reason, NULL::VARCHAR AS field
            FROM landed WHERE n IS NULL),
els AS (SELECT l.shop_id, l.ds, l.page, x.position, x.e FROM el x JOIN landed l ON l.run_id = x.run_id AND l.page = x.page),
cls AS (SELECT shop_id, ds, page, position::INTEGER AS position,
               {_problem_case('reason')} AS reason, {_problem_case('field')} AS field FROM els)
SELECT * FROM not_arr UNION ALL SELECT * FROM cls WHERE reason IS NOT NULL"""

SALES_RESTATEMENT_HISTORY_SQL = f"""WITH {STAGING_CTES},
ended AS (SELECT run_id, (MAX(fetched_at) AT TIME ZONE 'UTC')::DATE AS known_on FROM sales_pages GROUP BY 1),
sums AS (SELECT run_id, COUNT(*) AS n, SUM(price) AS total FROM records
         WHERE run_id IN (SELECT run_id FROM runs WHERE conforming) GROUP BY 1),
run_day AS (SELECT r.shop_id, r.ds, r.run_id, e.known_on, COALESCE(s.n, 0) AS n, COALESCE(s.total, 0) AS total
            FROM runs r JOIN ended e ON e.run_id = r.run_id LEFT JOIN sums s ON s.run_id = r.run_id),
dates AS (SELECT DISTINCT ds, known_on FROM run_day),
known AS (SELECT d.ds, d.known_on, r.shop_id, ARG_MAX(r.n, r.run_id) AS n, ARG_MAX(r.total, r.run_id) AS total
          FROM dates d JOIN run_day r ON r.ds = d.ds AND r.known_on <= d.known_on GROUP BY 1, 2, 3),
totals AS (SELECT ds, known_on, SUM(n)::BIGINT AS records, SUM(total)::BIGINT AS price_total FROM known GROUP BY 1, 2),
steps AS (SELECT *, LAG(records, 1, 0) OVER w AS r0, LAG(price_total, 1, 0) OVER w AS p0
          FROM totals WINDOW w AS (PARTITION BY ds ORDER BY known_on))
SELECT ds, known_on, (known_on - ds)::INTEGER AS lag_days, records, price_total
FROM steps WHERE records <> r0 OR price_total <> p0"""

SALES_LOAD_LEDGER_SQL = f"""WITH {STAGING_CTES},
placed AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY shop_id, ds, run_id ORDER BY page) AS place FROM facts WHERE page >= 1),
ends AS (SELECT shop_id, ds, run_id,
                LEAST(COALESCE(MIN(CASE WHEN page <> place THEN place END), MAX(page) + 1),
                      COALESCE(MIN(CASE WHEN is200 IS NOT TRUE THEN page END), MAX(page) + 1)) AS stop
         FROM placed GROUP BY 1, 2, 3),
failing AS (SELECT run_id, page, MIN(position) AS position FROM el_ok WHERE NOT ok GROUP BY 1, 2),
judged AS (SELECT e.shop_id, e.ds, e.run_id, e.stop, BOOL_OR(f.page = e.stop) AS logged,
                  MAX(CASE WHEN f.page = e.stop THEN f.http_status END) AS status,
                  MIN(CASE WHEN f.page < e.stop AND NOT f.parses THEN f.page END) AS unparsed,
                  MIN(CASE WHEN f.page < e.stop AND NOT f.conforms THEN f.page END) AS refused,
                  COALESCE(SUM(CASE WHEN f.page < e.stop THEN f.n END), 0) AS n
           FROM ends e JOIN facts f ON f.shop_id = e.shop_id AND f.ds = e.ds AND f.run_id = e.run_id GROUP BY 1, 2, 3, 4),
named AS (SELECT *, CASE WHEN NOT logged THEN 'incomplete' WHEN stop = 1 AND status = 404 THEN 'no_data'
                         WHEN status IS DISTINCT FROM 404 THEN 'http_error' WHEN unparsed IS NOT NULL THEN 'bad_json'
                         WHEN refused IS NOT NULL THEN 'bad_record' ELSE 'staged' END AS outcome FROM judged),
added AS (SELECT *, CASE WHEN outcome = 'staged' THEN n ELSE 0 END::BIGINT AS rows_added FROM named)
SELECT a.shop_id, a.ds, a.run_id, outcome,
       CASE outcome WHEN 'staged' THEN NULL WHEN 'bad_json' THEN unparsed WHEN 'bad_record' THEN refused ELSE stop END::INTEGER AS page,
       CASE WHEN outcome = 'bad_record' THEN f.position END::INTEGER AS position,
       LAG(rows_added, 1, 0) OVER (PARTITION BY a.shop_id, a.ds ORDER BY a.run_id) AS rows_removed, rows_added
FROM added a LEFT JOIN failing f ON f.run_id = a.run_id AND f.page = a.refused"""

# the blanks that separate words; names of the feed hold no other
CLIENT_ERASURE_SQL = f"""WITH {STAGING_CTES}
SELECT * FROM staged
WHERE lower(trim(regexp_replace(client, '\\s+', ' ', 'g'))) <> 'counter walk-in'"""
