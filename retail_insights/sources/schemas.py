"""Declared schemas of the job's inputs and tables.

Declaring them keeps readers from inferring types (a full extra pass over the
data, and a different answer per file) and keeps sales text exactly as sent.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The six data columns of a sales export line, in the classic file layout.
SALES_COLUMNS = ["order_id", "customer_id", "product_id", "quantity", "price", "order_date"]

# Columns the newer export layout adds.
SALES_EXT_COLUMNS = ["channel", "store_code", "discount"]

# Where a line came from: its file and when that file was loaded.
LOAD_COLUMNS = ["file_name", "loaded_at"]

SALES_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in SALES_COLUMNS])

GEO = T.StructType([T.StructField("lat", T.StringType()), T.StructField("lng", T.StringType())])

ADDRESS = T.StructType(
    [
        T.StructField("street", T.StringType()),
        T.StructField("suite", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("zipcode", T.StringType()),
        T.StructField("geo", GEO),
    ]
)

COMPANY = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("catchPhrase", T.StringType()),
        T.StructField("bs", T.StringType()),
    ]
)

# A user record as the profile service returns it, plus when it was fetched.
USER_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("username", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("website", T.StringType()),
        T.StructField("address", ADDRESS),
        T.StructField("company", COMPANY),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
)

COORD = T.StructType([T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType())])

CONDITION = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("main", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("icon", T.StringType()),
    ]
)

CONDITIONS = T.ArrayType(CONDITION)

# The fields of a weather reply the job reads. ``main`` (measurements) stays raw
# JSON text because its layout is not relied on.
WEATHER_REPLY_SCHEMA = T.StructType(
    [
        T.StructField("coord", COORD),
        T.StructField("weather", CONDITIONS),
        T.StructField("main", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("dt", T.TimestampNTZType()),
    ]
)
