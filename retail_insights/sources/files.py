"""Readers for the raw deliveries: sales CSV files and JSON replies.

Schemas are always declared. Inference would read the data an extra time and
could type a column differently from one delivery to the next; the sales
export must stay text exactly as sent (``' 12'``, ``'0042'``, ``'12,99'``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .schemas import SALES_TEXT_SCHEMA, USER_SCHEMA

# CSV as the export writes it: a header line, fields quoted with '"' where
# needed and quotes inside fields doubled. White space is data, not padding.
# An empty unquoted field is NULL while a quoted empty field ("") is the empty
# text: the NULL marker is set to a character that never occurs in text, so the
# reader does not also turn "" into NULL. A quoted field may span lines, so each
# file is read from its start by one task; a delivery is many files.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "\u0000",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "mode": "PERMISSIVE",
}

# JSON timestamps as the services write them: ISO local date-time, optional fraction.
JSON_OPTIONS = {
    "multiLine": "true",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}


def read_sales_csv(
    spark: SparkSession, path: str | list[str], schema: T.StructType = SALES_TEXT_SCHEMA, breaks_in_fields: bool = True
) -> DataFrame:
    """Sales lines from CSV files with a header, every column as text.

    With ``breaks_in_fields`` a quoted field may hold a line break, and one task reads each file. Say False
    where the export never writes such fields: large files are then split over many tasks.

    The header must name the declared columns (checked, not assumed, so a file
    of another layout fails instead of shifting columns). An empty field reads
    as NULL; nothing is trimmed or re-cased.
    """
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("enforceSchema", "false").option("multiLine", breaks_in_fields).csv(path)


def read_json_records(spark: SparkSession, path: str | list[str], schema: T.StructType = USER_SCHEMA) -> DataFrame:
    """Records from JSON documents, each document an array of records or one record.

    A top-level array gives one row per element. Fields missing from a record
    read as NULL and fields outside ``schema`` are ignored. Each document is
    parsed whole by one task, which suits service replies of bounded size.
    """
    return spark.read.schema(schema).options(**JSON_OPTIONS).json(path)
