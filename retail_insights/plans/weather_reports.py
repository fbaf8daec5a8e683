"""Sales by the weather at the customer's location, and the weather data itself.

The weather label belongs to a user, not to a line: it is the primary
condition of the latest reply at the user's coordinates. So lines are first
aggregated per customer key, the per-key rows meet the users (one row each)
and their labels, and only then are totals formed per label. Neither join
ever carries a hot customer's individual lines.

The reply table holds one row per location after picking the latest reply.
Spark's adaptive execution broadcasts it when its measured size is small and
falls back to a sort-merge join otherwise, so no size is assumed here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.parsing import customer_key, mean_cents, money, money_total, order_year_month
from ..functions.text import location_key as location_key_expr
from ..functions.weather import condition_label, coordinate, primary_condition
from ..operators.joins import spread_join, users_left_join_sales
from ..operators.users import current_users, user_location
from ..operators.weather import latest_replies, users_with_weather_label
from ..sources import tables
from .customer_reports import per_customer
from .sql_parts import (
    LATEST_WEATHER_CTE,
    SALES_CTE,
    USER_LABELS_CTE,
    USERS_CTE,
    cents_sql,
    coord_sql,
    exact_ratio_cents_sql,
    key_sql,
)


def _located_users(user_profiles: DataFrame) -> DataFrame:
    """Current users with only their coordinate text, ``lat`` and ``lng``."""
    return current_users(user_profiles, lat=F.col("address.geo.lat"), lng=F.col("address.geo.lng"))


def _labelled_users(user_profiles: DataFrame, weather_replies: DataFrame) -> DataFrame:
    users = _located_users(user_profiles)
    return users_with_weather_label(users, weather_replies, "lat", "lng").select("id", "Weather")


def join_weather(user_profiles: DataFrame, sales: DataFrame, weather_replies: DataFrame) -> DataFrame:
    """Every user-sale row with the latest reply at the user's location attached.

    The reply is attached to the users (one row each) before the lines are
    joined, so the row count equals the user-sales join's.
    """
    users = user_location(_located_users(user_profiles), "lat", "lng")
    replies = latest_replies(weather_replies).select(
        F.col("lat").alias("loc_lat"), F.col("lon").alias("loc_lon"), "coord", "weather", "main"
    )
    users = spread_join(users, replies, ["loc_lat", "loc_lon"], ["id"]).select("id", "coord", "weather", "main")
    joined = users_left_join_sales(
        users, sales, ["id", "coord", "weather", "main"], ["order_id", "product_id", "price"]
    )
    return joined.select("id", "order_id", "product_id", "price", "coord", "weather", "main")


JOIN_WEATHER_SQL = f"""
WITH {USERS_CTE}, {LATEST_WEATHER_CTE}
SELECT u.id, s.order_id, s.product_id, s.price, w.coord, w.weather, w.main
FROM users u
LEFT JOIN latest_weather w ON {coord_sql('u.address.geo.lat')} = w.lat AND {coord_sql('u.address.geo.lng')} = w.lon
LEFT JOIN order_rows s ON u.id = {key_sql('s.customer_id')}
"""


def sales_by_weather(user_profiles: DataFrame, sales: DataFrame, weather_replies: DataFrame) -> DataFrame:
    """Sales amount per primary weather label; users without lines still make their label appear."""
    totals = per_customer(sales, F.sum(money("price")).alias("amount"))
    users = _labelled_users(user_profiles, weather_replies)
    joined = users.join(totals, users.id == totals.ckey, "left")
    return joined.groupBy("Weather").agg(money_total(F.col("amount")).alias("Sales_Price"))


SALES_BY_WEATHER_SQL = f"""
WITH {USERS_CTE}, {LATEST_WEATHER_CTE}, {USER_LABELS_CTE}, {SALES_CTE}
SELECT l.Weather, {cents_sql('sum(s.amount)')} AS Sales_Price
FROM user_labels l LEFT JOIN sales s ON l.id = s.ckey
GROUP BY l.Weather
"""


def avg_sales_by_weather(user_profiles: DataFrame, sales: DataFrame, weather_replies: DataFrame) -> DataFrame:
    """Mean amount per line for each primary weather label, rounded half up to cents."""
    amount = money("price")
    totals = per_customer(sales, F.sum(amount).alias("amount"), F.count(amount).alias("priced"))
    users = _labelled_users(user_profiles, weather_replies)
    joined = users.join(totals, users.id == totals.ckey, "left")
    per_label = joined.groupBy("Weather").agg(F.sum("amount").alias("amount"), F.sum("priced").alias("priced"))
    return per_label.select("Weather", mean_cents(F.col("amount"), F.col("priced")).alias("avg_sales_price"))


AVG_SALES_BY_WEATHER_SQL = f"""
WITH {USERS_CTE}, {LATEST_WEATHER_CTE}, {USER_LABELS_CTE}, {SALES_CTE}
SELECT l.Weather, {exact_ratio_cents_sql('sum(s.amount)', 'count(s.amount)')} AS avg_sales_price
FROM user_labels l LEFT JOIN sales s ON l.id = s.ckey
GROUP BY l.Weather
"""


def monthly_sales_by_weather(user_profiles: DataFrame, sales: DataFrame, weather_replies: DataFrame) -> DataFrame:
    """Lines and amount per year-month and weather label, known customers only."""
    keyed = sales.withColumns(
        {"ckey": customer_key("customer_id"), "year_month": order_year_month()}
    ).where(F.col("ckey").isNotNull())
    totals = keyed.groupBy("ckey", "year_month").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(money("price")).alias("amount")
    )
    users = _labelled_users(user_profiles, weather_replies)
    joined = users.join(totals, users.id == totals.ckey, "inner")
    return joined.groupBy("year_month", "Weather").agg(
        F.sum("lines").alias("lines"), money_total(F.col("amount")).alias("sales_amount")
    )


MONTHLY_SALES_BY_WEATHER_SQL = f"""
WITH {USERS_CTE}, {LATEST_WEATHER_CTE}, {USER_LABELS_CTE}, {SALES_CTE}
SELECT strftime(s.odate, '%Y-%m') AS year_month, l.Weather, count(*) AS lines,
       {cents_sql('sum(s.amount)')} AS sales_amount
FROM user_labels l JOIN sales s ON l.id = s.ckey
GROUP BY 1, 2
"""


def weather_condition_share(user_profiles: DataFrame, sales: DataFrame, weather_replies: DataFrame) -> DataFrame:
    """Lines, amount and share of the total amount per weather label, known customers only.

    The share's denominator is a window over the per-label aggregate, which
    holds one row per label.
    """
    totals = per_customer(sales, F.count(F.lit(1)).alias("lines"), F.sum(money("price")).alias("amount"))
    users = _labelled_users(user_profiles, weather_replies)
    joined = users.join(totals, users.id == totals.ckey, "inner")
    per_label = joined.groupBy("Weather").agg(F.sum("lines").alias("lines"), F.sum("amount").alias("amount"))
    everything = F.sum("amount").over(Window.partitionBy())
    share = F.when(everything != 0, F.col("amount").cast("double") / everything.cast("double"))
    return per_label.select(
        "Weather", "lines", F.round("amount", 2).cast("double").alias("sales_amount"), share.cast("double").alias("share")
    )


WEATHER_CONDITION_SHARE_SQL = f"""
WITH {USERS_CTE}, {LATEST_WEATHER_CTE}, {USER_LABELS_CTE}, {SALES_CTE},
g AS (SELECT l.Weather, count(*) AS lines, sum(s.amount) AS amount
      FROM user_labels l JOIN sales s ON l.id = s.ckey GROUP BY 1)
SELECT Weather, lines, {cents_sql('amount')} AS sales_amount,
       CASE WHEN sum(amount) OVER () <> 0 THEN CAST(amount AS DOUBLE) / CAST(sum(amount) OVER () AS DOUBLE) END AS share
FROM g
"""


def locations_without_weather(user_profiles: DataFrame, weather_replies: DataFrame) -> DataFrame:
    """Readable user locations with no weather reply at all, and how many users live there."""
    users = user_location(_located_users(user_profiles), "lat", "lng").where(
        F.col("loc_lat").isNotNull() & F.col("loc_lon").isNotNull()
    )
    replied = weather_replies.select(
        coordinate(F.col("req_lat")).alias("loc_lat"), coordinate(F.col("req_lon")).alias("loc_lon")
    ).distinct()
    # There is one row per user, so counting needs no distinct ids and shrinks shared locations first
    places = users.groupBy("loc_lat", "loc_lon").agg(F.count("id").alias("users"))
    missing = places.join(replied, ["loc_lat", "loc_lon"], "left_anti")
    return missing.select(F.col("loc_lat").alias("lat"), F.col("loc_lon").alias("lon"), "users")


LOCATIONS_WITHOUT_WEATHER_SQL = f"""
WITH {USERS_CTE},
u AS (SELECT id, {coord_sql('address.geo.lat')} AS lat, {coord_sql('address.geo.lng')} AS lon FROM users),
w AS (SELECT DISTINCT {coord_sql('req_lat')} AS lat, {coord_sql('req_lon')} AS lon FROM weather_replies)
SELECT lat, lon, count(DISTINCT id) AS users FROM u
WHERE lat IS NOT NULL AND lon IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM w WHERE w.lat = u.lat AND w.lon = u.lon)
GROUP BY lat, lon
"""


def location_key_mismatches(user_profiles: DataFrame, weather_replies: DataFrame) -> DataFrame:
    """Users whose location meets a reply as decimals but not as joined text.

    Each distinct location text is judged once, then given back to its users.
    """
    users = _located_users(user_profiles).where(F.col("lat").isNotNull() & F.col("lng").isNotNull())
    places = users.select("lat", "lng").distinct().withColumns(
        {
            "loc_lat": coordinate(F.col("lat")),
            "loc_lon": coordinate(F.col("lng")),
            "text_key": location_key_expr(F.col("lat"), F.col("lng")),
        }
    )
    numeric = weather_replies.select(
        coordinate(F.col("req_lat")).alias("loc_lat"), coordinate(F.col("req_lon")).alias("loc_lon")
    ).distinct()
    textual = weather_replies.select(location_key_expr(F.col("req_lat"), F.col("req_lon")).alias("text_key")).distinct()
    matched = places.join(numeric, ["loc_lat", "loc_lon"], "left_semi")
    odd = matched.join(textual, "text_key", "left_anti").select("lat", "lng")
    return spread_join(users, odd, ["lat", "lng"], ["id"], "inner").select("id", "lat", "lng")


LOCATION_KEY_MISMATCHES_SQL = f"""
WITH {USERS_CTE},
u AS (SELECT id, address.geo.lat AS lat, address.geo.lng AS lng FROM users
      WHERE address.geo.lat IS NOT NULL AND address.geo.lng IS NOT NULL)
SELECT id, lat, lng FROM u
WHERE EXISTS (SELECT 1 FROM weather_replies w
              WHERE {coord_sql('w.req_lat')} = {coord_sql('u.lat')} AND {coord_sql('w.req_lon')} = {coord_sql('u.lng')})
  AND NOT EXISTS (SELECT 1 FROM weather_replies w WHERE w.req_lat || w.req_lon = u.lat || u.lng)
"""


# --- Row-level views of the profile and weather records ------------------------------


def user_coordinates(user_profiles: DataFrame) -> DataFrame:
    """Latitude and longitude text of every user record."""
    return user_profiles.select(F.col("address.geo.lat").alias("lat"), F.col("address.geo.lng").alias("lng"))


USER_COORDINATES_SQL = "SELECT address.geo.lat AS lat, address.geo.lng AS lng FROM user_profiles"


def location_key(user_profiles: DataFrame) -> DataFrame:
    """Text location key of every user record: latitude then longitude, no separator."""
    return user_profiles.select(
        "id", location_key_expr(F.col("address.geo.lat"), F.col("address.geo.lng")).alias("u_lat_lng")
    )


LOCATION_KEY_SQL = "SELECT id, address.geo.lat || address.geo.lng AS u_lat_lng FROM user_profiles"


def weather_columns(weather_replies: DataFrame) -> DataFrame:
    """Each reply narrowed to its request key, coordinates, conditions and measurements."""
    return weather_replies.select("req_lat", "req_lon", "coord", "weather", "main")


WEATHER_COLUMNS_SQL = "SELECT req_lat, req_lon, coord, weather, main FROM weather_replies"


def primary_conditions(weather_replies: DataFrame) -> DataFrame:
    """The first-listed condition of each reply and its label (blank or missing becomes 'Other')."""
    return weather_replies.select(
        "req_lat",
        "req_lon",
        "fetched_at",
        primary_condition(F.col("weather")).alias("condition"),
        condition_label(F.col("weather")).alias("label"),
    )


PRIMARY_CONDITION_SQL = """
SELECT req_lat, req_lon, fetched_at, weather[1].main AS condition,
       coalesce(nullif(weather[1].main, ''), 'Other') AS label
FROM weather_replies
"""


# --- Runners over a folder of tables -----------------------------------------------


def _all(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        tables.user_profiles(spark, data_dir),
        tables.order_rows(spark, data_dir),
        tables.weather_replies(spark, data_dir),
    )


def run_join_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_weather(*_all(spark, data_dir))


def run_sales_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_by_weather(*_all(spark, data_dir))


def run_avg_sales_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return avg_sales_by_weather(*_all(spark, data_dir))


def run_monthly_sales_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_sales_by_weather(*_all(spark, data_dir))


def run_weather_condition_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_condition_share(*_all(spark, data_dir))


def run_locations_without_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return locations_without_weather(tables.user_profiles(spark, data_dir), tables.weather_replies(spark, data_dir))


def run_location_key_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    return location_key_mismatches(tables.user_profiles(spark, data_dir), tables.weather_replies(spark, data_dir))


def run_user_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_coordinates(tables.user_profiles(spark, data_dir))


def run_location_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return location_key(tables.user_profiles(spark, data_dir))


def run_weather_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_columns(tables.weather_replies(spark, data_dir))


def run_primary_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    return primary_conditions(tables.weather_replies(spark, data_dir))
