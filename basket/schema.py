"""Schemas and fixed values shared by the loads and the analyses."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
MONEY_SUM = T.DecimalType(20, 2)
MONEY_WIDE = T.DecimalType(38, 2)

# Columns of the fact table, in table order (the loaded purchase lines).
FACT_COLUMNS = (
    "id",
    "client_id",
    "gender",
    "product_id",
    "quantity",
    "price_per_item",
    "discount_per_item",
    "total_price",
    "purchase_datetime",
    "created_at",
)

FACT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("client_id", T.IntegerType(), False),
        T.StructField("gender", T.StringType(), True),
        T.StructField("product_id", T.IntegerType(), False),
        T.StructField("quantity", T.IntegerType(), False),
        T.StructField("price_per_item", MONEY, False),
        T.StructField("discount_per_item", MONEY, True),
        T.StructField("total_price", MONEY, False),
        T.StructField("purchase_datetime", T.TimestampNTZType(), False),
        T.StructField("created_at", T.TimestampNTZType(), True),
    ]
)

# Business columns that identify a purchase line (everything but id and load time).
LINE_COLUMNS = (
    "client_id",
    "gender",
    "product_id",
    "quantity",
    "price_per_item",
    "discount_per_item",
    "total_price",
    "purchase_datetime",
)

# The fact table as the loads write it: partitioned by the requested day.
LOADED_COLUMNS = FACT_COLUMNS + ("source_date",)

# One row per HTTP request of the purchase feed, with its raw answer.
FETCH_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType(), False),
        T.StructField("source_date", T.DateType(), False),
        T.StructField("page", T.IntegerType(), False),
        T.StructField("requested_at", T.TimestampNTZType(), False),
        T.StructField("http_status", T.IntegerType(), True),
        T.StructField("elapsed_ms", T.IntegerType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)

# The nine fields a feed record declares, in the order the feed documents them.
RAW_FIELDS = (
    "client_id",
    "gender",
    "product_id",
    "quantity",
    "price_per_item",
    "discount_per_item",
    "total_price",
    "purchase_datetime",
    "purchase_time_as_seconds_from_midnight",
)

# Every record field is decoded as text so that a bad value rejects only its own row.
RAW_RECORD_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in RAW_FIELDS])

PRESET_SCHEMA = T.StructType(
    [
        T.StructField("preset_id", T.LongType(), False),
        T.StructField("analysis", T.StringType(), False),
        T.StructField("start_date", T.DateType(), True),
        T.StructField("end_date", T.DateType(), True),
        T.StructField("scale", T.StringType(), True),
        T.StructField("as_of", T.DateType(), True),
        T.StructField("title", T.StringType(), True),
    ]
)

# The four dashboard analyses.
ANALYSES = ("abc_xyz", "rfm", "cohort_activity", "cohort_ltv")

# Period scales accepted by the ABC/XYZ analysis (weeks start on Monday).
SCALES = ("day", "week", "month", "quarter", "year")

# ABC class bounds on the cumulative share: A up to 80 %, B up to 95 %, else C.
ABC_A_SHARE = "0.8"
ABC_B_SHARE = "0.95"
# XYZ class bounds on the coefficient of variation: X up to 0.1, Y up to 0.25, else Z.
XYZ_X_CV = "0.1"
XYZ_Y_CV = "0.25"
# A product needs sales in at least this many periods to be classified.
MIN_ACTIVE_PERIODS = 2
# RFM scores split clients into this many equal-count tiles.
RFM_TILES = 3
