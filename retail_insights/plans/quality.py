"""Export quality: typing, validation, repeats and per-file monitoring.

Sales files are dirty (unreadable numbers and dates, padded keys), arrive more
than once (exact repeats, resent files) and sometimes late. These jobs type
the text leniently, validate lines into clean and quarantined sets, find and
remove copies, and summarise each delivered file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parsing import (
    DIGITS,
    PRICE_TEXT,
    SIGNED_DIGITS,
    key_bigint,
    key_int,
    money,
    strict_date,
    trimmed,
    whole,
)
from ..functions.text import fill_blanks as fill_blank_columns
from ..functions.text import normalize_timestamp
from ..functions.text import replace_commas as replace_comma_columns
from ..operators.parts import in_parts
from ..sources import tables
from ..sources.schemas import SALES_COLUMNS
from .sql_parts import date_sql, int_sql, key_sql, whole_sql


def typed_sales(sales: DataFrame) -> DataFrame:
    """Every line with its text cast to types; unreadable values become NULL, no row fails."""
    return sales.select(
        key_bigint("order_id").alias("order_id"),
        key_bigint("customer_id").alias("customer_id"),
        key_int("product_id").alias("product_id"),
        whole("quantity").alias("quantity"),
        money("price").alias("price"),
        strict_date("order_date").alias("order_date"),
        "file_name",
        "loaded_at",
    )


TYPED_SALES_SQL = f"""
SELECT {key_sql('order_id')} AS order_id, {key_sql('customer_id')} AS customer_id,
       {int_sql('product_id')} AS product_id, {whole_sql('quantity')} AS quantity,
       TRY_CAST(trim(price) AS DECIMAL(24,6)) AS price, {date_sql()} AS order_date, file_name, loaded_at
FROM order_rows
"""


def normalize_timestamps(sales: DataFrame, fmt: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """The order date text and its normalised form (see ``normalize_timestamp``)."""
    return sales.select("order_date", normalize_timestamp(F.col("order_date"), fmt).alias("normalized"))


NORMALIZE_TIMESTAMPS_SQL = """
SELECT order_date,
  CASE WHEN order_date IS NULL THEN NULL
       WHEN contains(order_date, 'T') AND length(order_date) >= 19 THEN substr(replace(order_date, 'T', ' '), 1, 19)
       WHEN regexp_full_match(order_date, '[0-9]{10,18}') AND CAST(order_date AS HUGEINT) <= 253402300799999
         THEN strftime(make_timestamp(CAST(order_date AS BIGINT) * 1000), '%Y-%m-%d %H:%M:%S')
       ELSE order_date END AS normalized
FROM order_rows
"""


def fill_blanks(sales_ext: DataFrame, columns: Sequence[str] = ("channel", "store_code")) -> DataFrame:
    """Every line of the newer export with NULL or '' relabelled 'Other' in the listed columns."""
    return fill_blank_columns(sales_ext, columns)


FILL_BLANKS_SQL = """
SELECT order_id, customer_id, product_id, price, quantity, order_date,
       coalesce(nullif(channel, ''), 'Other') AS channel, coalesce(nullif(store_code, ''), 'Other') AS store_code,
       discount, file_name, loaded_at
FROM order_rows_ext
"""


def replace_commas(user_profiles: DataFrame) -> DataFrame:
    """Company name, catch phrase and street of every user record, commas replaced by '_'."""
    flat = user_profiles.select(
        "id",
        F.col("company.name").alias("company_name"),
        F.col("company.catchPhrase").alias("catch_phrase"),
        F.col("address.street").alias("street"),
    )
    return replace_comma_columns(flat, ["company_name", "catch_phrase", "street"])


REPLACE_COMMAS_SQL = """
SELECT id, replace(company.name, ',', '_') AS company_name, replace(company.catchPhrase, ',', '_') AS catch_phrase,
       replace(address.street, ',', '_') AS street
FROM user_profiles
"""


def union_by_name(sales: DataFrame, sales_ext: DataFrame) -> DataFrame:
    """Lines of both export layouts, matched by column name; absent columns read NULL."""
    return sales.unionByName(sales_ext, allowMissingColumns=True)


UNION_BY_NAME_SQL = """
SELECT order_id, customer_id, product_id, quantity, price, order_date, file_name, loaded_at,
       NULL::VARCHAR AS channel, NULL::VARCHAR AS store_code, NULL::VARCHAR AS discount FROM order_rows
UNION ALL
SELECT order_id, customer_id, product_id, quantity, price, order_date, file_name, loaded_at,
       channel, store_code, discount FROM order_rows_ext
"""


# --- Validation ---------------------------------------------------------------------


def _fits_bigint(t: Column, pattern: str) -> Column:
    return t.rlike(pattern) & t.try_cast("bigint").isNotNull()


def _quantity_ok(t: Column) -> Column:
    value = t.try_cast("bigint")
    return t.rlike(DIGITS) & value.between(1, 2147483647)


def sale_checks(strict_keys: bool) -> list[tuple[str, Column]]:
    """(column, passes) pairs in the order lines are checked.

    With ``strict_keys`` the three keys must be plain digits, as the quarantine
    demands; otherwise an optional sign is accepted, as the column profile does.
    """
    key_pattern = DIGITS if strict_keys else SIGNED_DIGITS
    return [
        ("order_id", _fits_bigint(trimmed("order_id"), key_pattern)),
        ("customer_id", _fits_bigint(trimmed("customer_id"), key_pattern)),
        ("product_id", _fits_bigint(trimmed("product_id"), key_pattern)),
        ("quantity", _quantity_ok(trimmed("quantity"))),
        ("price", trimmed("price").rlike(PRICE_TEXT)),
        ("order_date", strict_date("order_date").isNotNull()),
    ]


def with_reject_reason(sales: DataFrame) -> DataFrame:
    """Adds ``reason``: NULL for a valid line, else the first failing column's name."""
    reason = F.lit(None).cast("string")
    for name, passes in reversed(sale_checks(strict_keys=True)):
        reason = F.when(~F.coalesce(passes, F.lit(False)), F.lit(name)).otherwise(reason)
    return sales.withColumn("reason", reason)


def _reason_sql() -> str:
    def fits(c: str) -> str:
        return f"(regexp_full_match(trim({c}), '[0-9]+') AND TRY_CAST(trim({c}) AS BIGINT) IS NOT NULL)"

    checks = [
        ("order_id", fits("order_id")),
        ("customer_id", fits("customer_id")),
        ("product_id", fits("product_id")),
        ("quantity", "(regexp_full_match(trim(quantity), '[0-9]+') AND TRY_CAST(trim(quantity) AS HUGEINT) BETWEEN 1 AND 2147483647)"),
        ("price", "regexp_full_match(trim(price), '-?[0-9]+(\\.[0-9]{1,2})?')"),
        ("order_date", f"({date_sql()} IS NOT NULL)"),
    ]
    whens = " ".join(f"WHEN NOT coalesce({cond}, false) THEN '{name}'" for name, cond in checks)
    return f"CASE {whens} END"


QUARANTINE_BAD_SALES_SQL = f"""
SELECT order_id, customer_id, product_id, quantity, price, order_date, file_name, loaded_at, {_reason_sql()} AS reason
FROM order_rows
"""


def column_quality_profile(sales: DataFrame) -> DataFrame:
    """Per sales column: NULL, blank, unreadable and readable value counts.

    Each line's six values are first classified once (0 NULL, 1 blank, 2 bad,
    3 good); one global aggregate then counts the classes (partial per task,
    one row merged), and the counts are unpivoted into six rows.
    """
    checks = dict(sale_checks(strict_keys=False))
    classes = []
    for name in SALES_COLUMNS:
        value = F.col(name)
        status = (
            F.when(value.isNull(), 0)
            .when(trimmed(name) == "", 1)
            .when(F.coalesce(checks[name], F.lit(False)), 3)
            .otherwise(2)
        )
        classes.append(status.alias(name))
    kinds = ["nulls", "blanks", "bad", "good"]
    counts = sales.select(*classes).agg(
        *[F.count(F.when(F.col(n) == k, True)).alias(f"{n}__{kinds[k]}") for n in SALES_COLUMNS for k in range(4)]
    )
    stacked = ", ".join(
        f"'{n}', `{n}__nulls`, `{n}__blanks`, `{n}__bad`, `{n}__good`" for n in SALES_COLUMNS
    )
    return counts.selectExpr(
        f"stack({len(SALES_COLUMNS)}, {stacked}) AS (column_name, nulls, blanks, bad, good)"
    )


def _profile_sql() -> str:
    def signed(c: str) -> str:
        return f"(regexp_full_match(trim({c}), '[+-]?[0-9]+') AND TRY_CAST(trim({c}) AS BIGINT) IS NOT NULL)"

    rules = {
        "order_id": signed("order_id"),
        "customer_id": signed("customer_id"),
        "product_id": signed("product_id"),
        "quantity": "(regexp_full_match(trim(quantity), '[0-9]+') AND TRY_CAST(trim(quantity) AS HUGEINT) BETWEEN 1 AND 2147483647)",
        "price": "regexp_full_match(trim(price), '-?[0-9]+(\\.[0-9]{1,2})?')",
        "order_date": f"({date_sql()} IS NOT NULL)",
    }
    parts = []
    for c, rule in rules.items():
        blank = f"({c} IS NOT NULL AND trim({c}) = '')"
        good = f"({c} IS NOT NULL AND NOT {blank} AND coalesce({rule}, false))"
        parts.append(
            f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
            f"count(*) FILTER (WHERE {blank}) AS blanks, "
            f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT {blank} AND NOT {good}) AS bad, "
            f"count(*) FILTER (WHERE {good}) AS good FROM order_rows"
        )
    return "\nUNION ALL\n".join(parts)


COLUMN_QUALITY_PROFILE_SQL = _profile_sql()


# --- Repeats ------------------------------------------------------------------------


def duplicate_sale_rows(sales: DataFrame) -> DataFrame:
    """Six-column line values delivered more than once, with copy and file counts and load range.

    Grouping treats NULL as equal to NULL, as copies require.
    """
    per_value = in_parts(sales, SALES_COLUMNS).groupBy(*SALES_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("file_name").alias("files"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    return per_value.where(F.col("copies") > 1)


DUPLICATE_SALE_ROWS_SQL = f"""
SELECT {', '.join(SALES_COLUMNS)}, count(*) AS copies, count(DISTINCT file_name) AS files,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM order_rows GROUP BY ALL HAVING count(*) > 1
"""


def first_deliveries(sales: DataFrame) -> DataFrame:
    """One row per distinct six-column value: its earliest-loaded copy (smallest file name on ties)."""
    first = F.min(F.struct("loaded_at", "file_name")).alias("first")
    return in_parts(sales, SALES_COLUMNS).groupBy(*SALES_COLUMNS).agg(first).select(
        *SALES_COLUMNS, F.col("first.file_name").alias("file_name"), F.col("first.loaded_at").alias("loaded_at")
    )


def dedup_sales_rows(sales: DataFrame) -> DataFrame:
    """Sales lines with exact repeats and resent copies removed, keeping the first delivery."""
    return first_deliveries(sales)


DEDUP_SALES_ROWS_SQL = f"""
SELECT {', '.join(SALES_COLUMNS)}, file_name, loaded_at FROM order_rows
QUALIFY row_number() OVER (PARTITION BY {', '.join(SALES_COLUMNS)} ORDER BY loaded_at, file_name) = 1
"""


def file_load_summary(sales: DataFrame) -> DataFrame:
    """Per delivered file: load time, lines, order-date range and unreadable dates."""
    date = strict_date("order_date")
    return sales.groupBy("file_name").agg(
        F.min("loaded_at").alias("loaded_at"),
        F.count(F.lit(1)).alias("lines"),
        F.min(date).alias("min_order_date"),
        F.max(date).alias("max_order_date"),
        F.count(F.when(date.isNull(), True)).alias("bad_dates"),
    )


FILE_LOAD_SUMMARY_SQL = f"""
SELECT file_name, min(loaded_at) AS loaded_at, count(*) AS lines, min({date_sql()}) AS min_order_date,
       max({date_sql()}) AS max_order_date, count(*) FILTER (WHERE {date_sql()} IS NULL) AS bad_dates
FROM order_rows GROUP BY file_name
"""


# --- Runners over a folder of tables -----------------------------------------------


def run_typed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_sales(tables.order_rows(spark, data_dir))


def run_normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_timestamps(tables.order_rows(spark, data_dir))


def run_fill_blanks(spark: SparkSession, data_dir: str) -> DataFrame:
    return fill_blanks(tables.order_rows_ext(spark, data_dir))


def run_replace_commas(spark: SparkSession, data_dir: str) -> DataFrame:
    return replace_commas(tables.user_profiles(spark, data_dir))


def run_union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_by_name(tables.order_rows(spark, data_dir), tables.order_rows_ext(spark, data_dir))


def run_column_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return column_quality_profile(tables.order_rows(spark, data_dir))


def run_duplicate_sale_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_sale_rows(tables.order_rows(spark, data_dir))


def run_dedup_sales_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup_sales_rows(tables.order_rows(spark, data_dir))


def run_file_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return file_load_summary(tables.order_rows(spark, data_dir))
