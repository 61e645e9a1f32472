"""Declared schemas of the review, business and feed tables.

Schemas are declared, never inferred: inference scans the data an extra time and changes its
answer with the data it happens to see.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Review record fields in record order, with the JSON kind each must have in a feed object:
# "string", "number" (any JSON number, read as double) or "integer".
REVIEW_FIELDS = [
    ("review_id", "string"),
    ("user_id", "string"),
    ("business_id", "string"),
    ("stars", "number"),
    ("useful", "integer"),
    ("funny", "integer"),
    ("cool", "integer"),
    ("text", "string"),
    ("date", "string"),
]

# The two business fields the city jobs read.
BUSINESS_CITY_FIELDS = [("business_id", "string"), ("city", "string")]

# Business fields kept by the business merge job.
BUSINESS_MERGE_FIELDS = [
    ("business_id", "string"),
    ("name", "string"),
    ("city", "string"),
    ("state", "string"),
    ("is_open", "integer"),
]

_SPARK_TYPE = {"string": T.StringType(), "number": T.DoubleType(), "integer": T.LongType()}


def struct_for(fields) -> T.StructType:
    """Spark schema for a list of (name, JSON kind) pairs."""
    return T.StructType([T.StructField(name, _SPARK_TYPE[kind], True) for name, kind in fields])


REVIEW_SCHEMA = struct_for(REVIEW_FIELDS)
REVIEW_COLUMNS = [name for name, _ in REVIEW_FIELDS]
BUSINESS_CITY_SCHEMA = struct_for(BUSINESS_CITY_FIELDS)

BUSINESS_SCHEMA = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("is_open", T.LongType()),
    T.StructField("categories", T.StringType()),
    T.StructField("attributes", T.StructType([
        T.StructField("price_range", T.LongType()),
        T.StructField("accepts_cards", T.BooleanType()),
        T.StructField("wifi", T.StringType()),
    ])),
])

# One row per line of a raw feed file, as landed by the ingestion system.
FEED_LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType(), False),
    T.StructField("file_name", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("arrived_at", T.TimestampType(), False),
    T.StructField("value", T.StringType(), False),
])
