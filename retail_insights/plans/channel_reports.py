"""Reports on how and when customers buy: sales channel and day of the week.

The newer export layout names the channel a line was sold through and the
discount granted. Channel text is written inconsistently ('Web', 'phone '),
so it is compared trimmed and in lower case; a missing channel is 'unknown'.
Discounts are fractions ('0.05') or percentages ('10%'); an empty or
unreadable discount counts as none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parsing import cents, customer_key, money, num, strict_date
from ..sources import tables
from .sql_parts import SALES_CTE, cents_sql, key_sql, money_sql

UNKNOWN_CHANNEL = "unknown"


def channel_label(c: Column) -> Column:
    """Channel text trimmed and lower-cased; NULL or blank becomes 'unknown'."""
    label = F.lower(F.trim(c))
    return F.when(label.isNull() | (label == ""), F.lit(UNKNOWN_CHANNEL)).otherwise(label)


def discount_rate(c: Column) -> Column:
    """Discount as a fraction: '0.05' is 0.05 and '10%' is 0.10; NULL if empty or unreadable."""
    t = F.trim(c)
    percent = F.regexp_replace(t, "%$", "").try_cast("decimal(12,6)") / 100
    return F.when(t.endswith("%"), percent).otherwise(t.try_cast("decimal(12,6)")).cast("decimal(12,6)")


def sales_by_channel(sales_ext: DataFrame) -> DataFrame:
    """Per channel: lines, discounted lines, gross amount and amount after discount."""
    rate = F.coalesce(discount_rate(F.col("discount")), F.lit(0).cast("decimal(12,6)"))
    amount = money("price")
    return sales_ext.groupBy(channel_label(F.col("channel")).alias("channel")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(rate > 0, True)).alias("discounted_lines"),
        cents(F.sum(amount)).alias("sales_amount"),
        cents(F.sum(amount * (F.lit(1) - rate))).alias("net_amount"),
    )


SALES_BY_CHANNEL_SQL = f"""
WITH x AS (
  SELECT CASE WHEN lower(trim(channel)) IS NULL OR lower(trim(channel)) = '' THEN 'unknown'
              ELSE lower(trim(channel)) END AS channel,
         {money_sql()} AS amount,
         coalesce(CASE WHEN ends_with(trim(discount), '%')
                       THEN TRY_CAST(rtrim(trim(discount), '%') AS DECIMAL(12,6)) * 0.01
                       ELSE TRY_CAST(trim(discount) AS DECIMAL(12,6)) END, 0) AS rate
  FROM order_rows_ext)
SELECT channel, count(*) AS lines, count(*) FILTER (WHERE rate > 0) AS discounted_lines,
       {cents_sql('sum(amount)')} AS sales_amount, {cents_sql('sum(amount * (1 - rate))')} AS net_amount
FROM x GROUP BY channel
"""


def sales_by_store(sales_ext: DataFrame) -> DataFrame:
    """Per store code of lines sold through the 'store' channel: lines, customers and amounts.

    Store codes are compared trimmed and upper-cased; a store line without a
    code forms one NULL group. Customers are distinct customer keys.
    """
    rate = F.coalesce(discount_rate(F.col("discount")), F.lit(0).cast("decimal(12,6)"))
    amount = money("price")
    store_lines = sales_ext.where(channel_label(F.col("channel")) == "store")
    return store_lines.groupBy(F.upper(F.trim("store_code")).alias("store_code")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(customer_key("customer_id")).alias("customers"),
        cents(F.sum(amount)).alias("sales_amount"),
        cents(F.sum(amount * (F.lit(1) - rate))).alias("net_amount"),
    )


SALES_BY_STORE_SQL = f"""
WITH x AS (
  SELECT upper(trim(store_code)) AS store_code, {key_sql('customer_id')} AS ckey, {money_sql()} AS amount,
         coalesce(CASE WHEN ends_with(trim(discount), '%')
                       THEN TRY_CAST(rtrim(trim(discount), '%') AS DECIMAL(12,6)) * 0.01
                       ELSE TRY_CAST(trim(discount) AS DECIMAL(12,6)) END, 0) AS rate
  FROM order_rows_ext WHERE lower(trim(channel)) = 'store')
SELECT store_code, count(*) AS lines, count(DISTINCT ckey) AS customers,
       {cents_sql('sum(amount)')} AS sales_amount, {cents_sql('sum(amount * (1 - rate))')} AS net_amount
FROM x GROUP BY store_code
"""


def weekday_sales(sales: DataFrame) -> DataFrame:
    """Lines, quantity and amount per day of the week of the order date (1 = Monday).

    Lines whose order date is not a valid yyyy-MM-dd form one NULL group.
    """
    d = strict_date("order_date")
    return sales.groupBy(
        (F.weekday(d) + 1).alias("weekday"), F.date_format(d, "E").alias("day_name")
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(num("quantity")).alias("quantity"),
        cents(F.sum(money("price"))).alias("sales_amount"),
    )


WEEKDAY_SALES_SQL = f"""
WITH {SALES_CTE}
SELECT CAST(isodow(odate) AS INTEGER) AS weekday, strftime(odate, '%a') AS day_name, count(*) AS lines,
       sum(qty) AS quantity, {cents_sql('sum(amount)')} AS sales_amount
FROM sales GROUP BY 1, 2
"""


def run_sales_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_by_channel(tables.order_rows_ext(spark, data_dir))


def run_weekday_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekday_sales(tables.order_rows(spark, data_dir))


def run_sales_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_by_store(tables.order_rows_ext(spark, data_dir))
