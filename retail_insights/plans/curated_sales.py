"""The cleaning job: both export layouts, without copies, split into typed sales and rejected lines.

All lines are checked once and stored with their result. The clean and the quarantine table are read
from that store, and the counts are observed while it is written, so nothing is computed twice. All four
tables are published as one release: they always belong to the same run, and a rerun replaces them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions.parsing import trimmed
from ..operators.parts import in_parts
from ..sources import tables
from ..sources.catalog import ensure_database, publish_release
from ..sources.schemas import SALES_COLUMNS, SALES_EXT_COLUMNS
from .quality import UNION_BY_NAME_SQL, union_by_name, with_reject_reason
from .sql_parts import date_sql

# Digits before the point that the stored price type has room for.
PRICE_FITS = r"^-?[0-9]{1,16}(\.[0-9]{1,2})?\z"
TYPES = {
    "order_id": "bigint",
    "customer_id": "bigint",
    "product_id": "bigint",
    "quantity": "int",
    "price": "decimal(18,2)",
    "order_date": "date",
}


def checked_sales(sales: DataFrame, sales_ext: DataFrame) -> DataFrame:
    """The first delivery of each line, with the ``reason`` it fails for, or NULL, and its number of ``copies``.

    Lines are copies when all nine data columns are equal, NULL equal to NULL.
    """
    lines = union_by_name(sales, sales_ext)
    first = F.min(F.struct("loaded_at", "file_name")).alias("first")
    values = [*SALES_COLUMNS, *SALES_EXT_COLUMNS]
    firsts = in_parts(lines, values).groupBy(*values).agg(first, F.count(F.lit(1)).alias("copies"))
    rows = firsts.select(*SALES_COLUMNS, *SALES_EXT_COLUMNS, "first.file_name", "first.loaded_at", "copies")
    checked = with_reject_reason(rows)
    too_long = ~trimmed("price").rlike(PRICE_FITS) & F.coalesce(F.col("reason") == "order_date", F.lit(True))
    return checked.withColumn("reason", F.when(too_long, F.lit("price")).otherwise(F.col("reason")))


def curate_sales(sales: DataFrame, sales_ext: DataFrame, database: str) -> dict[str, DataFrame]:
    """Publish ``checked_sales``, ``curated_sales``, ``rejected_sales`` and ``curation_counts``.

    ``curation_counts`` has one row per measure: delivered lines, dropped copies, curated lines and the rejected
    ones per reason. The first is the sum of the others.
    """
    spark = sales.sparkSession
    ensure_database(spark, database)
    seen = Observation()
    is_bad = {f"rejected: {name}": F.count(F.when(F.col("reason") == name, 1)) for name in SALES_COLUMNS}
    measures = {
        "delivered": F.coalesce(F.sum("copies"), F.lit(0)),
        "dropped copies": F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)),
        "curated": F.count(F.when(F.col("reason").isNull(), 1)),
        **is_bad,
    }

    def curated(done: Mapping[str, DataFrame]) -> DataFrame:
        good = done["checked_sales"].where(F.col("reason").isNull())
        typed = [(F.col(c) if c == "order_date" else trimmed(c)).cast(kind).alias(c) for c, kind in TYPES.items()]
        return good.select(*typed, *SALES_EXT_COLUMNS, "file_name", "loaded_at")

    return publish_release(
        spark,
        database,
        {
            "checked_sales": lambda done: checked_sales(sales, sales_ext).observe(seen, *[c.alias(n) for n, c in measures.items()]),
            "curated_sales": curated,
            "rejected_sales": lambda done: done["checked_sales"].where(F.col("reason").isNotNull()).drop("copies"),
            "curation_counts": lambda done: spark.createDataFrame([(m, seen.get[m]) for m in measures], "measure string, rows long"),
        },
    )


CURATED_SALES_RUN_SQL = f"""
WITH firsts AS (SELECT * FROM ({UNION_BY_NAME_SQL})
     QUALIFY row_number() OVER (PARTITION BY {', '.join([*SALES_COLUMNS, *SALES_EXT_COLUMNS])} ORDER BY loaded_at, file_name) = 1)
SELECT TRY_CAST(trim(order_id) AS BIGINT) AS order_id, TRY_CAST(trim(customer_id) AS BIGINT) AS customer_id,
       TRY_CAST(trim(product_id) AS BIGINT) AS product_id, TRY_CAST(trim(quantity) AS INTEGER) AS quantity,
       TRY_CAST(trim(price) AS DECIMAL(18,2)) AS price, {date_sql()} AS order_date,
       channel, store_code, discount, file_name, loaded_at
FROM firsts
WHERE {' AND '.join(f"regexp_full_match(trim({c}), '[0-9]+') AND TRY_CAST(trim({c}) AS BIGINT) IS NOT NULL" for c in SALES_COLUMNS[:3])}
  AND regexp_full_match(trim(quantity), '[0-9]+') AND TRY_CAST(trim(quantity) AS HUGEINT) BETWEEN 1 AND 2147483647
  AND regexp_full_match(trim(price), '-?[0-9]{{1,16}}(\\.[0-9]{{1,2}})?') AND {date_sql()} IS NOT NULL
"""


def run_curated_sales_run(spark: SparkSession, data_dir: str, database: str = "curated_db") -> DataFrame:
    return curate_sales(tables.order_rows(spark, data_dir), tables.order_rows_ext(spark, data_dir), database)["curated_sales"]
