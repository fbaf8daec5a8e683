"""Reports that tie sales lines to user profiles.

Users are the current profile records (latest fetch per id). A sales line
belongs to the user whose id equals its customer key: the trimmed
``customer_id`` text read as bigint when it is an optional sign and digits.
Lines of unknown customers drop out of user-based reports.

Where a report only needs per-user measures, the lines are aggregated per
customer key before meeting the users (aggregation below the join): the
partial aggregate collapses a hot customer to one row per task, and the join
then pairs one row per user with at most one row per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parsing import (
    customer_key,
    key_bigint,
    key_int,
    mean_cents,
    money,
    money_total,
    num,
    order_year_month,
    strict_date,
    whole,
)
from ..operators.joins import users_left_join_sales
from ..operators.users import current_users
from ..sources import tables
from .sql_parts import SALES_CTE, USERS_CTE, cents_sql, exact_ratio_cents_sql, int_sql, key_sql, money_sql, num_sql, whole_sql

USER_COLUMNS = ["id", "name", "username", "email", "phone", "website", "address", "company"]
SALE_COLUMNS = ["order_id", "customer_id", "product_id", "quantity", "price", "order_date"]


def per_customer(sales: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate lines per customer key (``ckey``), leaving out lines without a key."""
    keyed = sales.withColumn("ckey", customer_key("customer_id")).where(F.col("ckey").isNotNull())
    return keyed.groupBy("ckey").agg(*measures)


# --- Row-level joins ---------------------------------------------------------------


def join_customer_sales(user_profiles: DataFrame, sales: DataFrame) -> DataFrame:
    """Each current user paired with every one of its lines, or once with NULL line columns."""
    return users_left_join_sales(current_users(user_profiles), sales, USER_COLUMNS, SALE_COLUMNS)


JOIN_CUSTOMER_SALES_SQL = f"""
WITH {USERS_CTE}
SELECT u.id, u.name, u.username, u.email, u.phone, u.website, u.address, u.company,
       s.order_id, s.customer_id, s.product_id, s.quantity, s.price, s.order_date
FROM users u LEFT JOIN order_rows s ON u.id = {key_sql('s.customer_id')}
"""


def customer_sale_columns(user_profiles: DataFrame, sales: DataFrame) -> DataFrame:
    """The user-sales join narrowed to user id, name, username and the line's text fields."""
    users = current_users(user_profiles, "name", "username")
    sale_cols = ["order_id", "product_id", "quantity", "price", "order_date"]
    return users_left_join_sales(users, sales, ["id", "name", "username"], sale_cols)


CUSTOMER_SALE_COLUMNS_SQL = f"""
WITH {USERS_CTE}
SELECT u.id, u.name, u.username, s.order_id, s.product_id, s.quantity, s.price, s.order_date
FROM users u LEFT JOIN order_rows s ON u.id = {key_sql('s.customer_id')}
"""

# The sixteen typed columns of the final user-sales table.
USERSALES_COLUMNS = [
    "id", "name", "phone", "username", "customer_id", "email", "website", "city", "street", "zipcode",
    "company_name", "order_id", "product_id", "quantity", "price", "order_date",
]


def flatten_user_sales(joined: DataFrame) -> DataFrame:
    """Flatten a user-sales join into the sixteen typed usersales columns.

    Address and company fields come out of their structs; order and product
    numbers are read as integers, quantity and price as doubles; other text
    stays exactly as it was.
    """
    return joined.select(
        "id", "name", "phone", "username", "customer_id", "email", "website",
        F.col("address.city").alias("city"),
        F.col("address.street").alias("street"),
        F.col("address.zipcode").alias("zipcode"),
        F.col("company.name").alias("company_name"),
        key_bigint("order_id").alias("order_id"),
        key_int("product_id").alias("product_id"),
        num("quantity").alias("quantity"),
        num("price").alias("price"),
        "order_date",
    )


def flat_customer_sales(user_profiles: DataFrame, sales: DataFrame) -> DataFrame:
    """The user-sales join as the final usersales table's sixteen typed columns."""
    return flatten_user_sales(join_customer_sales(user_profiles, sales))


FLAT_CUSTOMER_SALES_SQL = f"""
WITH {USERS_CTE}
SELECT u.id, u.name, u.phone, u.username, s.customer_id, u.email, u.website,
       u.address.city AS city, u.address.street AS street, u.address.zipcode AS zipcode,
       u.company.name AS company_name, {key_sql('s.order_id')} AS order_id, {int_sql('s.product_id')} AS product_id,
       {num_sql('s.quantity')} AS quantity, {num_sql('s.price')} AS price, s.order_date
FROM users u LEFT JOIN order_rows s ON u.id = {key_sql('s.customer_id')}
"""


# --- Per-user totals ---------------------------------------------------------------


def _user_totals(user_profiles: DataFrame, sales: DataFrame, amount: Column) -> DataFrame:
    users = current_users(user_profiles, "name")
    totals = per_customer(sales, amount.alias("total_sales_amount"))
    return users.join(totals, users.id == totals.ckey, "left").select("id", "name", "total_sales_amount")


def sales_per_customer(user_profiles: DataFrame, sales: DataFrame) -> DataFrame:
    """Per current user: the sum of each line's price truncated to a whole number (NULL without any)."""
    return _user_totals(user_profiles, sales, F.sum(whole("price")))


SALES_PER_CUSTOMER_SQL = f"""
WITH {USERS_CTE}
SELECT u.id, u.name, CAST(sum({whole_sql('s.price')}) AS BIGINT) AS total_sales_amount
FROM users u LEFT JOIN order_rows s ON u.id = {key_sql('s.customer_id')}
GROUP BY u.id, u.name
"""


def sales_per_customer_exact(user_profiles: DataFrame, sales: DataFrame) -> DataFrame:
    """Per current user: the exact sum of prices, rounded half up to cents."""
    return _user_totals(user_profiles, sales, money_total(money("price")))


SALES_PER_CUSTOMER_EXACT_SQL = f"""
WITH {USERS_CTE}
SELECT u.id, u.name, {cents_sql('sum(' + money_sql('s.price') + ')')} AS total_sales_amount
FROM users u LEFT JOIN order_rows s ON u.id = {key_sql('s.customer_id')}
GROUP BY u.id, u.name
"""


def top_customers(user_profiles: DataFrame, sales: DataFrame, k: int = 10) -> DataFrame:
    """The k users with the largest truncated-price total; NULL totals last, ties to the smaller id."""
    totals = sales_per_customer(user_profiles, sales)
    return totals.orderBy(F.desc_nulls_last("total_sales_amount"), F.asc("id")).limit(k)


TOP_CUSTOMERS_SQL = f"""
WITH {USERS_CTE}
SELECT u.id, u.name, CAST(sum({whole_sql('s.price')}) AS BIGINT) AS total_sales_amount
FROM users u LEFT JOIN order_rows s ON u.id = {key_sql('s.customer_id')}
GROUP BY u.id, u.name
ORDER BY total_sales_amount DESC NULLS LAST, u.id ASC LIMIT 10
"""


def customers_without_sales(user_profiles: DataFrame, sales: DataFrame) -> DataFrame:
    """Current users with no sales line at all: id, name and email."""
    keys = sales.select(customer_key("customer_id").alias("ckey")).where(F.col("ckey").isNotNull()).distinct()
    users = current_users(user_profiles, "name", "email")
    return users.join(keys, users.id == keys.ckey, "left_anti")


CUSTOMERS_WITHOUT_SALES_SQL = f"""
WITH {USERS_CTE}
SELECT id, name, email FROM users u
WHERE NOT EXISTS (SELECT 1 FROM order_rows s WHERE {key_sql('s.customer_id')} = u.id)
"""


def sales_of_unknown_customers(user_profiles: DataFrame, sales: DataFrame) -> DataFrame:
    """Lines whose customer text gives no key or a key with no profile, per exact customer text.

    Lines are first aggregated per customer text, so the anti join against the
    user ids sees one row per distinct text.
    """
    per_text = sales.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(money("price")).alias("amount")
    )
    per_text = per_text.withColumn("ckey", customer_key("customer_id"))
    ids = user_profiles.select(F.col("id").alias("uid")).distinct()
    unknown = per_text.join(ids, per_text.ckey == ids.uid, "left_anti")
    return unknown.select(
        "customer_id",
        F.col("ckey").isNotNull().alias("has_key"),
        "lines",
        F.round("amount", 2).cast("double").alias("sales_amount"),
    )


SALES_OF_UNKNOWN_CUSTOMERS_SQL = f"""
WITH {SALES_CTE}
SELECT customer_id, bool_or(ckey IS NOT NULL) AS has_key, count(*) AS lines,
       {cents_sql('sum(amount)')} AS sales_amount
FROM sales s
WHERE ckey IS NULL OR NOT EXISTS (SELECT 1 FROM user_profiles u WHERE u.id = s.ckey)
GROUP BY customer_id
"""


def customer_order_stats(user_profiles: DataFrame, sales: DataFrame) -> DataFrame:
    """Per current user: orders, lines, amount, average order value and first and last order date."""
    amount = money("price")
    date = strict_date("order_date")
    stats = per_customer(
        sales,
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(amount).alias("amount"),
        F.min(date).alias("first_order_date"),
        F.max(date).alias("last_order_date"),
    )
    users = current_users(user_profiles, "id")
    joined = users.join(stats, users.id == stats.ckey, "left")
    return joined.select(
        "id",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.round("amount", 2).cast("double").alias("sales_amount"),
        mean_cents(F.col("amount"), F.col("orders")).alias("avg_order_value"),
        "first_order_date",
        "last_order_date",
    )


CUSTOMER_ORDER_STATS_SQL = f"""
WITH {USERS_CTE}, {SALES_CTE},
k AS (SELECT ckey, count(DISTINCT order_id) AS orders, count(*) AS lines, sum(amount) AS amount,
             min(odate) AS first_order_date, max(odate) AS last_order_date
      FROM sales WHERE ckey IS NOT NULL GROUP BY ckey)
SELECT u.id, coalesce(k.orders, 0) AS orders, coalesce(k.lines, 0) AS lines,
       {cents_sql('k.amount')} AS sales_amount,
       {exact_ratio_cents_sql('k.amount', 'k.orders')} AS avg_order_value,
       k.first_order_date, k.last_order_date
FROM users u LEFT JOIN k ON u.id = k.ckey
"""


def _sales_by_user_field(user_profiles: DataFrame, sales: DataFrame, field: Column, name: str) -> DataFrame:
    totals = per_customer(sales, F.count(F.lit(1)).alias("lines"), F.sum(money("price")).alias("amount"))
    users = current_users(user_profiles, **{name: field})
    joined = users.join(totals, users.id == totals.ckey, "inner")
    return joined.groupBy(name).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("lines").alias("lines"),
        money_total(F.col("amount")).alias("sales_amount"),
    )


def sales_by_city(user_profiles: DataFrame, sales: DataFrame) -> DataFrame:
    """Customers with lines, lines and amount per exact city text of the user's address."""
    return _sales_by_user_field(user_profiles, sales, F.col("address.city"), "city")


SALES_BY_CITY_SQL = f"""
WITH {USERS_CTE}, {SALES_CTE}
SELECT u.address.city AS city, count(DISTINCT u.id) AS customers, count(*) AS lines,
       {cents_sql('sum(s.amount)')} AS sales_amount
FROM users u JOIN sales s ON u.id = s.ckey GROUP BY 1
"""


def sales_by_company(user_profiles: DataFrame, sales: DataFrame) -> DataFrame:
    """Customers with lines, lines and amount per exact company name."""
    return _sales_by_user_field(user_profiles, sales, F.col("company.name"), "company_name")


SALES_BY_COMPANY_SQL = f"""
WITH {USERS_CTE}, {SALES_CTE}
SELECT u.company.name AS company_name, count(DISTINCT u.id) AS customers, count(*) AS lines,
       {cents_sql('sum(s.amount)')} AS sales_amount
FROM users u JOIN sales s ON u.id = s.ckey GROUP BY 1
"""


def user_profile_changes(user_profiles: DataFrame) -> DataFrame:
    """Users whose distinct records differ over time, with which fields changed from first to latest."""
    distinct_records = user_profiles.distinct()
    record = F.struct(*[F.col(c) for c in user_profiles.columns if c != "id"])
    per_user = distinct_records.groupBy("id").agg(
        F.count(F.lit(1)).alias("records"),
        F.min_by(record, "fetched_at").alias("first"),
        F.max_by(record, "fetched_at").alias("latest"),
    )

    def changed(field: str) -> Column:
        return ~F.col(f"first.{field}").eqNullSafe(F.col(f"latest.{field}"))

    return per_user.where(F.col("records") >= 2).select(
        "id",
        "records",
        changed("email").alias("email_changed"),
        changed("phone").alias("phone_changed"),
        changed("address").alias("address_changed"),
        changed("company").alias("company_changed"),
        F.col("first.fetched_at").alias("first_fetched_at"),
        F.col("latest.fetched_at").alias("last_fetched_at"),
    )


USER_PROFILE_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT * FROM user_profiles),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at) AS a,
             row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS z,
             count(*) OVER (PARTITION BY id) AS records FROM d)
SELECT f.id, f.records,
       f.email IS DISTINCT FROM l.email AS email_changed,
       f.phone IS DISTINCT FROM l.phone AS phone_changed,
       f.address IS DISTINCT FROM l.address AS address_changed,
       f.company IS DISTINCT FROM l.company AS company_changed,
       f.fetched_at AS first_fetched_at, l.fetched_at AS last_fetched_at
FROM r f JOIN r l ON f.id = l.id AND f.a = 1 AND l.z = 1
WHERE f.records >= 2
"""


def _month_start(year_month_col: str) -> Column:
    return F.to_date(F.concat(F.col(year_month_col), F.lit("-01")))


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Customers by the month of their first purchase and how many buy again in later months.

    Works on distinct (customer key, year-month) pairs of lines with a valid
    order date, so every customer counts once per month however many lines it
    has. Output: cohort_month, months_since (0 is the first month), customers
    active that month, cohort_size and retention = customers / cohort_size.
    """
    active = (
        sales.select(customer_key("customer_id").alias("k"), order_year_month().alias("ym"))
        .where(F.col("k").isNotNull() & F.col("ym").isNotNull())
        .distinct()
    )
    first = active.groupBy("k").agg(F.min("ym").alias("cohort_month"))
    since = F.months_between(_month_start("ym"), _month_start("cohort_month")).cast("int")
    per = active.join(first, "k").groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("customers")
    )
    sizes = per.where(F.col("months_since") == 0).select("cohort_month", F.col("customers").alias("cohort_size"))
    return per.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "customers", "cohort_size",
        (F.col("customers") / F.col("cohort_size")).alias("retention"),
    )


COHORT_RETENTION_SQL = f"""
WITH {SALES_CTE},
a AS (SELECT DISTINCT ckey AS k, strftime(odate, '%Y-%m') AS ym FROM sales WHERE ckey IS NOT NULL AND odate IS NOT NULL),
f AS (SELECT k, min(ym) AS cohort_month FROM a GROUP BY k),
p AS (SELECT f.cohort_month,
             CAST(date_diff('month', CAST(f.cohort_month || '-01' AS DATE), CAST(a.ym || '-01' AS DATE)) AS INTEGER) AS months_since,
             count(*) AS customers
      FROM a JOIN f USING (k) GROUP BY 1, 2)
SELECT p.cohort_month, p.months_since, p.customers, s.customers AS cohort_size,
       CAST(p.customers AS DOUBLE) / s.customers AS retention
FROM p JOIN p s ON s.cohort_month = p.cohort_month AND s.months_since = 0
"""


# --- Runners over a folder of tables -----------------------------------------------


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.user_profiles(spark, data_dir), tables.order_rows(spark, data_dir)


def run_join_customer_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_customer_sales(*_inputs(spark, data_dir))


def run_customer_sale_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_sale_columns(*_inputs(spark, data_dir))


def run_flat_customer_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return flat_customer_sales(*_inputs(spark, data_dir))


def run_sales_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_per_customer(*_inputs(spark, data_dir))


def run_sales_per_customer_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_per_customer_exact(*_inputs(spark, data_dir))


def run_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_customers(*_inputs(spark, data_dir))


def run_customers_without_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers_without_sales(*_inputs(spark, data_dir))


def run_sales_of_unknown_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_of_unknown_customers(*_inputs(spark, data_dir))


def run_customer_order_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_order_stats(*_inputs(spark, data_dir))


def run_sales_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_by_city(*_inputs(spark, data_dir))


def run_sales_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_by_company(*_inputs(spark, data_dir))


def run_user_profile_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_profile_changes(tables.user_profiles(spark, data_dir))


def run_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_retention(tables.order_rows(spark, data_dir))
