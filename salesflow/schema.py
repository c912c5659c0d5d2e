"""Schemas of the sales feed: the response log, the raw zone and the staged records."""

from __future__ import annotations

import json

from pyspark.sql import types as T

# The staged Avro record: the four sales fields of the feed, then the lineage
# that locates each record in the feed (shop, page and 0-based position in the
# page's array). No field is nullable; ``ds`` is the partition column.
SALES_RECORD_AVSC = json.dumps(
    {
        "type": "record",
        "name": "SalesRecord",
        "fields": [
            {"name": "client", "type": "string"},
            {"name": "purchase_date", "type": "string"},
            {"name": "product", "type": "string"},
            {"name": "price", "type": "int"},
            {"name": "shop_id", "type": "long"},
            {"name": "page", "type": "int"},
            {"name": "position", "type": "int"},
        ],
    }
)

STAGED_FIELDS = ("client", "purchase_date", "product", "price", "shop_id", "page", "position")
#: Staged fields of 32 bits.
INT_FIELDS = ("price", "page", "position")
STAGED_COLUMNS = ("shop_id", "ds", "page", "position", "client", "purchase_date", "product", "price")

RESPONSE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("shop_id", T.LongType()),
        T.StructField("ds", T.DateType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
        T.StructField("run_id", T.LongType()),
    ]
)

# One landed page per line in the raw zone; ``ds`` is the partition column.
RAW_PAGE_SCHEMA = T.StructType(
    [
        T.StructField("shop_id", T.LongType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("ds", T.DateType()),
    ]
)

STAGED_SCHEMA = T.StructType(
    [
        T.StructField("client", T.StringType()),
        T.StructField("purchase_date", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("price", T.IntegerType()),
        T.StructField("shop_id", T.LongType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("ds", T.DateType()),
    ]
)
