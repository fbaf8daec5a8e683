"""The batch job: land the raw deliveries as master tables and build usersales.

Master tables live in one database (``sales_db`` by default):

* ``salesmaster`` - sales lines exactly as delivered (all text);
* ``usermaster`` - user-profile records as fetched (nested);
* ``weathermaster`` - one weather reply per user location, the latest;
* ``usersales`` - the flat, typed user-sales table, built by a configurable
  SQL template over the joined view.

Every job overwrites its tables, so a rerun or a restart after a failure ends
with the same tables and never duplicates rows.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.weather import coordinate
from ..operators.joins import spread_join, users_left_join_sales
from ..operators.latest import latest_per_key
from ..operators.users import current_users, user_location
from ..operators.weather import latest_replies
from ..sources import tables
from ..sources.catalog import (
    ensure_database,
    evolve_table,
    merge_latest,
    publish_release,
    save_table,
    table_name,
)
from ..sources.files import read_json_records, read_sales_csv
from ..sources.http_json import fetch_json_records
from ..sources.weather_service import Fetch, fetch_weather, http_get
from . import customer_reports, quality, sales_reports, weather_reports
from .customer_reports import SALE_COLUMNS, USER_COLUMNS
from .sql_parts import LATEST_WEATHER_CTE, USERS_CTE, key_sql

DEFAULT_DATABASE = "sales_db"

# The usersales template: flattens the joined view into sixteen typed columns.
# '%s' stands for the view's name. Reads order and product numbers as integers
# and quantity and price as doubles, leniently: unreadable text gives NULL.
USERSALES_SQL_TEMPLATE = r"""
SELECT id, name, phone, username, customer_id, email, website,
       address.city AS city, address.street AS street, address.zipcode AS zipcode,
       company.name AS company_name,
       CASE WHEN trim(order_id) RLIKE '^[+-]?[0-9]+\\z' THEN try_cast(trim(order_id) AS BIGINT) END AS order_id,
       CASE WHEN trim(product_id) RLIKE '^[+-]?[0-9]+\\z' THEN try_cast(trim(product_id) AS INT) END AS product_id,
       CASE WHEN trim(quantity) RLIKE '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\\z'
            THEN try_cast(trim(quantity) AS DOUBLE) END AS quantity,
       CASE WHEN trim(price) RLIKE '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\\z'
            THEN try_cast(trim(price) AS DOUBLE) END AS price,
       order_date
FROM %s
"""


@dataclass(frozen=True)
class JobConfig:
    """What a run of the job is configured with."""

    database: str = DEFAULT_DATABASE
    view_name: str = "sales_master"
    sql: str = USERSALES_SQL_TEMPLATE
    extra: Mapping[str, object] = field(default_factory=dict)

    @staticmethod
    def from_json_text(text: str) -> "JobConfig":
        """Parse a configuration document with keys ``dbName``, ``tableNameTarget`` and ``sql``.

        Values may contain raw line breaks, as hand-written configuration
        often does; they are accepted.
        """
        raw = json.loads(text, strict=False)
        known = {"dbName", "tableNameTarget", "sql"}
        return JobConfig(
            database=raw.get("dbName", DEFAULT_DATABASE),
            view_name=raw.get("tableNameTarget", "sales_master"),
            sql=raw.get("sql", USERSALES_SQL_TEMPLATE),
            extra={k: v for k, v in raw.items() if k not in known},
        )

    @staticmethod
    def load(spark: SparkSession, path: str) -> "JobConfig":
        """Read a configuration file through Spark, so any file system Spark reads works."""
        text = "\n".join(row.value for row in spark.read.text(path, wholetext=True).collect())
        return JobConfig.from_json_text(text)


def render_sql(template: str, view: str) -> str:
    """Put the view name where the template says ``%s``.

    Only a ``%s`` outside quoted literals is replaced, so ``LIKE '%sale%'``
    survives, and no other '%' needs doubling.
    """
    pieces = re.split(r"('(?:[^'\\]|\\.|'')*')", template)
    return "".join(p if i % 2 else p.replace("%s", view) for i, p in enumerate(pieces))


def sql_transform(df: DataFrame, view: str, template: str) -> DataFrame:
    """Register ``df`` as the temporary view ``view`` and run the SQL template over it."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(render_sql(template, view))


def user_sales_view(users: DataFrame, sales: DataFrame, weather: DataFrame) -> DataFrame:
    """The joined view the template runs over.

    Current users, each with its sales lines (or once without), and the
    latest weather reply at the user's location: ``weather`` holds one row per
    location (lat, lon decimals), so attaching it to the users adds no rows.
    """
    located = user_location(users)
    replies = weather.select(
        F.col("lat").alias("loc_lat"), F.col("lon").alias("loc_lon"), "coord", "weather", "main"
    )
    users_w = spread_join(located, replies, ["loc_lat", "loc_lon"], ["id"]).drop("loc_lat", "loc_lon")
    user_cols = [*USER_COLUMNS, "coord", "weather", "main"]
    return users_left_join_sales(users_w, sales, user_cols, SALE_COLUMNS)


# --- Landing ------------------------------------------------------------------------


def land_sales_csv(
    spark: SparkSession, csv_path: str | list[str], database: str = DEFAULT_DATABASE, breaks_in_fields: bool = True
) -> DataFrame:
    """Store daily sales CSV files unchanged as ``salesmaster``; returns the stored table.

    Say ``breaks_in_fields=False`` where no field holds a line break, so that large files are read in parallel.
    """
    ensure_database(spark, database)
    return save_table(read_sales_csv(spark, csv_path, breaks_in_fields=breaks_in_fields), table_name(database, "salesmaster"))


def land_user_profiles(spark: SparkSession, json_path: str | list[str], database: str = DEFAULT_DATABASE) -> DataFrame:
    """Store every user record of the JSON replies as ``usermaster``; returns the stored table."""
    ensure_database(spark, database)
    return save_table(read_json_records(spark, json_path), table_name(database, "usermaster"))


def is_url(source: str) -> bool:
    return source.startswith(("http://", "https://"))


def land_user_replies(
    spark: SparkSession, urls: list[str], database: str = DEFAULT_DATABASE, fetch: Fetch = http_get
) -> DataFrame:
    """Request the user-profile service's pages on the executors and store every record as ``usermaster``."""
    ensure_database(spark, database)
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    return save_table(fetch_json_records(pages, fetch=fetch), table_name(database, "usermaster"))


def land_weather_replies(weather_replies: DataFrame, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Store the latest reply per requested location as ``weathermaster``; returns the stored table."""
    spark = weather_replies.sparkSession
    ensure_database(spark, database)
    return save_table(latest_replies(weather_replies), table_name(database, "weathermaster"))


LAND_WEATHER_REPLIES_SQL = f"""
WITH {LATEST_WEATHER_CTE}
SELECT lat, lon, fetched_at, coord, weather, main, name, dt FROM latest_weather
"""


def run_land_weather_replies(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    return land_weather_replies(tables.weather_replies(spark, data_dir), database)


def user_locations(user_profiles: DataFrame) -> DataFrame:
    """Distinct readable user locations (lat, lon as decimal(9,4))."""
    located = user_profiles.select(
        coordinate(F.col("address.geo.lat")).alias("lat"), coordinate(F.col("address.geo.lng")).alias("lon")
    )
    return located.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).distinct()


def fetch_weather_by_location(
    user_profiles: DataFrame,
    base_url: str,
    api_key: str,
    fetch: Fetch = http_get,
    database: str = DEFAULT_DATABASE,
    table: str = "weather_fetches",
    partitions: int | None = None,
) -> DataFrame:
    """Request weather once per distinct user location and store the parsed replies.

    The replies are written to ``table`` before they are returned, so later
    actions read the stored rows instead of requesting again.
    """
    spark = user_profiles.sparkSession
    ensure_database(spark, database)
    replies = fetch_weather(user_locations(user_profiles), base_url, api_key, fetch=fetch, partitions=partitions)
    stored = save_table(replies, table_name(database, table))
    return stored.select("lat", "lon", "ok", "weather", "main")


# --- All four tables as one release ---------------------------------------------------


def republish_master_tables(
    sales: DataFrame, user_records: DataFrame, weather_replies: DataFrame, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Rebuild ``salesmaster``, ``usermaster``, ``weathermaster`` and ``usersales`` and publish them together.

    ``usermaster`` and ``weathermaster`` hold the latest record per user and location; ``usersales`` is built
    from the three others by the default template. A run that fails on the way changes none of the
    published tables. Returns the rows of each published table.
    """
    spark = sales.sparkSession
    ensure_database(spark, database)

    def usersales(done: Mapping[str, DataFrame]) -> DataFrame:
        view = user_sales_view(done["usermaster"], done["salesmaster"], done["weathermaster"])
        return sql_transform(view, "released_user_sales", USERSALES_SQL_TEMPLATE)

    published = publish_release(
        spark,
        database,
        {
            "salesmaster": lambda done: sales,
            "usermaster": lambda done: current_users(user_records),
            "weathermaster": lambda done: latest_replies(weather_replies),
            "usersales": usersales,
        },
    )
    counts = [df.agg(F.lit(table).alias("table_name"), F.count(F.lit(1)).alias("rows")) for table, df in published.items()]
    return reduce(DataFrame.unionByName, counts)


REPUBLISH_MASTER_TABLES_SQL = f"""
WITH {USERS_CTE}, {LATEST_WEATHER_CTE}
SELECT 'salesmaster' AS table_name, count(*) AS rows FROM order_rows
UNION ALL SELECT 'usermaster', count(*) FROM users
UNION ALL SELECT 'weathermaster', count(*) FROM latest_weather
UNION ALL SELECT 'usersales', count(*) FROM users u LEFT JOIN order_rows s ON u.id = {key_sql('s.customer_id')}
"""


def run_republish_master_tables(spark: SparkSession, data_dir: str, database: str = "sales_releases") -> DataFrame:
    return republish_master_tables(
        tables.order_rows(spark, data_dir), tables.user_profiles(spark, data_dir), tables.weather_replies(spark, data_dir), database
    )


# --- Merging and evolving -----------------------------------------------------------


def upsert_user_master(user_records: DataFrame, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Merge user records into ``usermaster`` so it holds the latest record per id."""
    spark = user_records.sparkSession
    ensure_database(spark, database)
    return merge_latest(spark, table_name(database, "usermaster"), user_records, ["id"], "fetched_at")


def evolve_sales_table(incoming: DataFrame, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Append lines of another export layout to ``salesmaster``, adding its new columns."""
    spark = incoming.sparkSession
    name = table_name(database, "salesmaster")
    evolve_table(spark, name, incoming)
    return spark.table(name)


# --- Validation into clean and quarantine tables ------------------------------------


def quarantine_bad_sales(sales: DataFrame, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Validate every line: valid ones go to ``clean_sales``, the rest with a reason to ``quarantined_sales``.

    Returns both tables together, every input line once, ``reason`` NULL for
    valid lines. ``reason_counts`` reports the quarantine per reason.
    """
    spark = sales.sparkSession
    ensure_database(spark, database)
    checked = quality.with_reject_reason(sales)
    clean = save_table(checked.where(F.col("reason").isNull()).drop("reason"), table_name(database, "clean_sales"))
    bad = save_table(checked.where(F.col("reason").isNotNull()), table_name(database, "quarantined_sales"))
    return clean.withColumn("reason", F.lit(None).cast("string")).unionByName(bad)


def reason_counts(spark: SparkSession, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Quarantined lines per reason."""
    return spark.table(table_name(database, "quarantined_sales")).groupBy("reason").count()


def run_quarantine_bad_sales(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    return quarantine_bad_sales(tables.order_rows(spark, data_dir), database)


# The default template yields the flat usersales rows.
SQL_TRANSFORM_SQL = customer_reports.FLAT_CUSTOMER_SALES_SQL


def run_sql_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """The usersales template over the joined view of the raw tables."""
    users = current_users(tables.user_profiles(spark, data_dir))
    weather = latest_replies(tables.weather_replies(spark, data_dir))
    view = user_sales_view(users, tables.order_rows(spark, data_dir), weather)
    return sql_transform(view, "user_sales_joined", USERSALES_SQL_TEMPLATE)


# --- The whole job -------------------------------------------------------------------


def report_set(sales: DataFrame, user_records: DataFrame, weather: DataFrame) -> dict[str, DataFrame]:
    """The job's reports over its master tables, as lazy DataFrames."""
    return {
        "sales_per_customer": customer_reports.sales_per_customer(user_records, sales),
        "avg_quantity_per_product": sales_reports.avg_quantity_per_product(sales),
        "top_product_by_quantity": sales_reports.top_product_by_quantity(sales),
        "top_product_by_price": sales_reports.top_product_by_price(sales),
        "monthly_sales_amount": sales_reports.monthly_sales_amount(sales),
        "quarterly_sales_amount": sales_reports.quarterly_sales_amount(sales),
        "monthly_sales_quantity": sales_reports.monthly_sales_quantity(sales),
        "quarterly_sales_quantity": sales_reports.quarterly_sales_quantity(sales),
        "top_customers": customer_reports.top_customers(user_records, sales),
        "sales_by_weather": _weather_report(weather_reports.sales_by_weather, user_records, sales, weather),
        "avg_sales_by_weather": _weather_report(weather_reports.avg_sales_by_weather, user_records, sales, weather),
    }


def _weather_report(report, user_records: DataFrame, sales: DataFrame, weather: DataFrame) -> DataFrame:
    # The weather reports take replies in the raw reply layout (req_lat, req_lon text).
    replies = weather.select(
        F.col("lat").cast("string").alias("req_lat"), F.col("lon").cast("string").alias("req_lon"), *weather.columns[2:]
    )
    return report(user_records, sales, replies)


@dataclass
class JobResult:
    usersales: DataFrame
    reports: dict[str, DataFrame]


def run_user_sales_job(
    spark: SparkSession,
    config: JobConfig,
    sales_path: str | list[str],
    users_source: str | list[str],
    weather_base_url: str,
    api_key: str,
    fetch: Fetch = http_get,
    weather_partitions: int | None = None,
) -> JobResult:
    """Run the whole batch job.

    1. Land the sales CSV files as ``salesmaster`` and the user replies as
       ``usermaster``; ``users_source`` is JSON files or the service's page URLs.
    2. Request weather once per distinct user location; store the replies as ``weathermaster``.
    3. Join current users to their lines and their location's weather, run the
       configured SQL over that view and store the result as ``usersales``.
    4. Return ``usersales`` and the reports over the master tables.
    """
    db = config.database
    ensure_database(spark, db)
    sales = land_sales_csv(spark, sales_path, db)
    sources = [users_source] if isinstance(users_source, str) else list(users_source)
    if all(is_url(s) for s in sources):
        records = land_user_replies(spark, sources, db, fetch)
    else:
        records = land_user_profiles(spark, users_source, db)
    locations = user_locations(records)
    replies = fetch_weather(locations, weather_base_url, api_key, fetch=fetch, partitions=weather_partitions)
    replies = replies.withColumn("fetched_at", F.localtimestamp())
    weather = latest_per_key(replies.where("ok"), ["lat", "lon"], "fetched_at").select(
        "lat", "lon", "fetched_at", "coord", "weather", "main", "name", "dt"
    )
    # No reply at all means an outage, which must not replace the weather stored before
    weather = save_table(weather, table_name(db, "weathermaster"), allow_empty=locations.isEmpty())
    view = user_sales_view(current_users(records), sales, weather)
    usersales = save_table(sql_transform(view, config.view_name, config.sql), table_name(db, "usersales"))
    return JobResult(usersales=usersales, reports=report_set(sales, records, weather))
