"""DuckDB expressions that state the lenient readers in SQL.

The report modules define reference SQL beside each report: an independent
statement of what the report returns, run by DuckDB over the same Parquet
tables in the test suite. These helpers spell the column readers of
``retail_insights.functions.parsing`` in DuckDB's dialect. DuckDB's casts are
more lenient than Spark's (``'12.0'`` casts to BIGINT 12), so every reader is
guarded by the same text pattern.
"""

from __future__ import annotations


def key_sql(c: str) -> str:
    """Customer or order key: optional sign and digits as BIGINT."""
    return f"(CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}) AS BIGINT) END)"


def int_sql(c: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}) AS INTEGER) END)"


def money_sql(c: str = "price") -> str:
    return f"TRY_CAST(trim({c}) AS DECIMAL(24,6))"


def num_sql(c: str = "quantity") -> str:
    return (
        f"(CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST(trim({c}) AS DOUBLE) END)"
    )


def whole_sql(c: str) -> str:
    return f"TRY_CAST(trunc(TRY_CAST(trim({c}) AS DECIMAL(38,9))) AS INTEGER)"


def date_sql(c: str = "order_date") -> str:
    return f"(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({c} AS DATE) END)"


def cents_sql(x: str) -> str:
    return f"CAST(round({x}, 2) AS DOUBLE)"


def coord_sql(c: str) -> str:
    return f"TRY_CAST(trim({c}) AS DECIMAL(9,4))"


# Current user records: the latest fetch per id.
USERS_CTE = "users AS (SELECT * FROM user_profiles QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1)"

# Latest weather reply per requested location, compared as decimals.
LATEST_WEATHER_CTE = (
    "latest_weather AS (SELECT * FROM (SELECT "
    + coord_sql("req_lat")
    + " AS lat, "
    + coord_sql("req_lon")
    + " AS lon, fetched_at, coord, weather, main, name, dt FROM weather_replies) "
    "QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY fetched_at DESC) = 1)"
)

# Primary condition label per current user.
USER_LABELS_CTE = (
    "user_labels AS (SELECT u.id, coalesce(nullif(w.weather[1].main, ''), 'Other') AS Weather "
    "FROM users u LEFT JOIN latest_weather w ON "
    + coord_sql("u.address.geo.lat")
    + " = w.lat AND "
    + coord_sql("u.address.geo.lng")
    + " = w.lon)"
)

# Sales lines with their parsed fields.
SALES_CTE = (
    "sales AS (SELECT *, "
    + key_sql("customer_id")
    + " AS ckey, "
    + money_sql("price")
    + " AS amount, "
    + num_sql("quantity")
    + " AS qty, "
    + date_sql("order_date")
    + " AS odate FROM order_rows)"
)


def exact_ratio_cents_sql(amount: str, count: str) -> str:
    """amount / count rounded half up to cents, computed exactly in integers.

    DuckDB divides decimals in floating point, which can tip a value lying
    exactly on a half cent; this states the exact result instead.
    """
    micros = f"CAST(({amount}) * 1000000 AS HUGEINT)"
    den = f"CAST(({count}) AS HUGEINT) * 1000000"
    magnitude = f"((abs({micros}) * 200 + {den}) // (2 * {den}))"
    return f"(CASE WHEN ({count}) <> 0 THEN CAST(sign({micros}) * {magnitude} AS DOUBLE) / 100 END)"
