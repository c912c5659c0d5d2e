"""The sales warehouse: one fact row per staged sale beside client and product dimensions.

Clients and products get numbers as ids the first time that they are seen. Dimensions only
grow, so an id means the same in every later load, also after a day has been corrected.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.functions.text import fold_name
from salesflow.operators.ordering import global_positions
from salesflow.operators.sinks import path_exists, write_days
from salesflow.plans import loads
from salesflow.plans.sales_reports import iso_date
from salesflow.session import new_work_dir, written
from salesflow.sources.tables import read_table

FACTS_SCHEMA = (
    "shop_id long, page int, position int, client_id long, product_id long, purchase_day date, price int, ds date"
)
FACT_COLUMNS = ["shop_id", "ds", "page", "position", "client_id", "product_id", "purchase_day", "price"]


def grow_dimension(names: DataFrame, path: str, id_col: str) -> DataFrame:
    """Append those of the distinct ``names`` (one column) that ``path`` lacks, and return the whole dimension.

    New names are numbered after the greatest id given so far. A load that stopped half way leaves
    valid rows; the next one numbers the rest. Only one load may run at a time.
    """
    spark, name = names.sparkSession, names.columns[0]
    schema = f"{id_col} long, {name} string"
    known = spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)
    last = known.agg(F.max(id_col)).first()[0] or 0
    new = global_positions(names.join(known, name, "left_anti"), [F.col(name)], id_col)
    new.select((F.col(id_col) + last).alias(id_col), name).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def load_sales_warehouse(staged: DataFrame, target: str, days: Iterable) -> DataFrame:
    """Replace the facts of ``days`` by the rows of ``staged``, which holds all their records.

    Writes ``sales`` (by ds), ``clients`` (``client_id, normal_client``) and ``products``
    (``product_id, product``) under ``target`` and returns the facts of all loads. Spellings of a
    client that differ in letter case or blanks share an id. ``purchase_day`` is null where the
    record's purchase_date is no date.
    """
    spark, days = staged.sparkSession, list(days)
    spellings = staged.select("client").dropDuplicates().withColumn("normal_client", fold_name(F.col("client")))
    spellings = written(spellings, "client-spellings")
    clients = grow_dimension(spellings.select("normal_client").dropDuplicates(), f"{target}/clients", "client_id")
    products = grow_dimension(staged.select("product").dropDuplicates(), f"{target}/products", "product_id")
    client_ids = spellings.join(clients, "normal_client").select("client", "client_id")
    facts = staged.join(client_ids, "client").join(products, "product")
    facts = facts.withColumn("purchase_day", iso_date(F.col("purchase_date"))).select(*FACT_COLUMNS)
    write_days(facts.hint("rebalance", "ds"), f"{target}/sales", days)
    return spark.read.schema(FACTS_SCHEMA).parquet(f"{target}/sales").select(*FACT_COLUMNS)


def sales_warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the whole response log, load a fresh warehouse from it and read its facts back."""
    work, log = new_work_dir(spark, "sales-warehouse"), read_table(spark, folder, "sales_pages")
    staged = loads.sales_full_refresh(log, f"{work}/stg").rows
    return load_sales_warehouse(staged, f"{work}/warehouse", [r.ds for r in log.select("ds").distinct().collect()])
