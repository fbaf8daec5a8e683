"""Reports over sales lines alone, known customer or not.

Every report is a grouped aggregate over the export lines. Spark computes
them as partial aggregates on the map side followed by one shuffle of the
partial results, so a hot key (one customer or product holding a large share
of the lines) sends one row per task, not all of its lines. Money is summed as
exact decimals and rounded half up to cents only at the end.

Each report has a DataFrame-level function taking the sales lines and a
``run_*`` function taking ``(spark, data_dir)`` that reads the tables from the
folder. ``*_SQL`` constants state the same reports in DuckDB SQL; the tests
compare both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.parsing import (
    cents,
    customer_key,
    money,
    money_total,
    num,
    order_year_month,
    strict_date,
    whole,
)
from ..operators.parts import in_parts
from ..sources import tables
from .sql_parts import SALES_CTE, cents_sql, date_sql, key_sql, money_sql, num_sql, whole_sql

SALE_TEXT_COLUMNS = ["order_id", "customer_id", "product_id", "quantity", "price"]


def _month(df: DataFrame) -> Column:
    return F.month(strict_date("order_date"))


# --- The job's core reports ----------------------------------------------------


def avg_quantity_per_product(sales: DataFrame) -> DataFrame:
    """Mean quantity per sales line for each product text, rounded half up to a whole number."""
    return sales.groupBy("product_id").agg(F.round(F.avg(num("quantity")), 0).alias("avgOrderQuantity"))


AVG_QUANTITY_PER_PRODUCT_SQL = f"""
SELECT product_id, CAST(round(avg({num_sql('quantity')}), 0) AS DOUBLE) AS avgOrderQuantity
FROM order_rows GROUP BY product_id
"""


def monthly_sales_amount(sales: DataFrame) -> DataFrame:
    """Sales amount per calendar month of the year (years merged; NULL month for unreadable dates)."""
    return sales.groupBy(_month(sales).alias("month")).agg(money_total(money("price")).alias("total_sales_monthly"))


MONTHLY_SALES_AMOUNT_SQL = f"""
SELECT CAST(month({date_sql()}) AS INTEGER) AS month, {cents_sql('sum(' + money_sql() + ')')} AS total_sales_monthly
FROM order_rows GROUP BY 1
"""


def quarterly_sales_amount(sales: DataFrame) -> DataFrame:
    """Sales amount per calendar quarter of the year, years merged."""
    return sales.groupBy(F.quarter(strict_date("order_date")).alias("quarter")).agg(
        money_total(money("price")).alias("total_sales_quarterly")
    )


QUARTERLY_SALES_AMOUNT_SQL = f"""
SELECT CAST(quarter({date_sql()}) AS INTEGER) AS quarter, {cents_sql('sum(' + money_sql() + ')')} AS total_sales_quarterly
FROM order_rows GROUP BY 1
"""


def sales_period_totals(sales: DataFrame) -> DataFrame:
    """Lines, amount and quantity per month, per quarter and in total, from one scan.

    ``level`` tells which of them a row is. Years are merged and unreadable dates have a NULL period. Lines are
    summed per month first; grouping sets then form all levels from those few rows, so the levels always agree.
    """
    months = sales.groupBy(_month(sales).alias("month")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(money("price")).alias("amount"), F.sum(num("quantity")).alias("quantity")
    )
    months = months.withColumn("quarter", F.ceil(F.col("month") / 3).cast("int"))
    levels = months.groupingSets([["month"], ["quarter"], []], "month", "quarter").agg(
        F.grouping_id("month", "quarter").alias("_set"),
        F.sum("lines").alias("lines"),
        money_total(F.col("amount")).alias("sales_amount"),
        F.sum("quantity").alias("quantity"),
    )
    level = F.when(F.col("_set") == 1, "month").when(F.col("_set") == 2, "quarter").otherwise("total")
    return levels.select(level.alias("level"), F.coalesce("month", "quarter").alias("period"), "lines", "sales_amount", "quantity")


SALES_PERIOD_TOTALS_SQL = f"""
WITH {SALES_CTE},
levels AS (SELECT 'month' AS level, month(odate) AS period, amount, qty FROM sales
           UNION ALL SELECT 'quarter', quarter(odate), amount, qty FROM sales
           UNION ALL SELECT 'total', NULL, amount, qty FROM sales)
SELECT level, CAST(period AS INTEGER) AS period, count(*) AS lines, {cents_sql('sum(amount)')} AS sales_amount, sum(qty) AS quantity
FROM levels GROUP BY level, period
"""


def monthly_sales_quantity(sales: DataFrame) -> DataFrame:
    """Quantity sold per calendar month of the year, years merged."""
    return sales.groupBy(_month(sales).alias("month")).agg(F.sum(num("quantity")).alias("total_sales_monthly"))


MONTHLY_SALES_QUANTITY_SQL = f"""
SELECT CAST(month({date_sql()}) AS INTEGER) AS month, sum({num_sql()}) AS total_sales_monthly
FROM order_rows GROUP BY 1
"""


def quarterly_sales_quantity(sales: DataFrame) -> DataFrame:
    """Quantity sold per calendar quarter of the year, years merged."""
    return sales.groupBy(F.quarter(strict_date("order_date")).alias("quarter")).agg(
        F.sum(num("quantity")).alias("total_sales_quarterly")
    )


QUARTERLY_SALES_QUANTITY_SQL = f"""
SELECT CAST(quarter({date_sql()}) AS INTEGER) AS quarter, sum({num_sql()}) AS total_sales_quarterly
FROM order_rows GROUP BY 1
"""


def top_product_by_quantity(sales: DataFrame, k: int = 1) -> DataFrame:
    """The k products with the largest total whole-number quantity.

    NULL totals sort last; ties go to the smaller product text, a NULL product
    after all texts. Sort plus limit plans as a per-task top-k followed by a
    merge of k rows per task.
    """
    totals = sales.groupBy("product_id").agg(F.sum(whole("quantity")).alias("ts_prod_quantity"))
    return totals.orderBy(F.desc_nulls_last("ts_prod_quantity"), F.asc_nulls_last("product_id")).limit(k)


TOP_PRODUCT_BY_QUANTITY_SQL = f"""
SELECT product_id, CAST(sum({whole_sql('quantity')}) AS BIGINT) AS ts_prod_quantity
FROM order_rows GROUP BY product_id
ORDER BY ts_prod_quantity DESC NULLS LAST, product_id ASC NULLS LAST LIMIT 1
"""


def top_product_by_price(sales: DataFrame, k: int = 1) -> DataFrame:
    """The k products with the largest sales amount (rounded to cents), ties to the smaller product text."""
    totals = sales.groupBy("product_id").agg(money_total(money("price")).alias("ts_prod_price"))
    return totals.orderBy(F.desc_nulls_last("ts_prod_price"), F.asc_nulls_last("product_id")).limit(k)


TOP_PRODUCT_BY_PRICE_SQL = f"""
SELECT product_id, {cents_sql('sum(' + money_sql() + ')')} AS ts_prod_price
FROM order_rows GROUP BY product_id
ORDER BY ts_prod_price DESC NULLS LAST, product_id ASC NULLS LAST LIMIT 1
"""


def _sorted_by(sales: DataFrame, part: str) -> DataFrame:
    parsed = strict_date("order_date")
    period = F.month(parsed) if part == "month" else F.quarter(parsed)
    out = sales.select(*SALE_TEXT_COLUMNS, parsed.alias("order_date"), period.alias(part))
    # Only 13 (or 5) distinct sort values exist: sorting by them alone would put a
    # whole month into one range partition. A row hash as a hidden second key lets
    # the range partitioner spread one month over many tasks; the order within a
    # month is left open.
    spread = F.xxhash64(*SALE_TEXT_COLUMNS, "order_date")
    return out.orderBy(F.asc_nulls_first(part), spread)


def sales_sorted_by_month(sales: DataFrame) -> DataFrame:
    """All lines with parsed order date and month of the year, ordered by month, NULL first."""
    return _sorted_by(sales, "month")


def sales_sorted_by_quarter(sales: DataFrame) -> DataFrame:
    """All lines with parsed order date and quarter, ordered by quarter, NULL first."""
    return _sorted_by(sales, "quarter")


SALES_SORTED_BY_MONTH_SQL = f"""
SELECT order_id, customer_id, product_id, quantity, price, {date_sql()} AS order_date,
       CAST(month({date_sql()}) AS INTEGER) AS month
FROM order_rows ORDER BY month NULLS FIRST
"""

SALES_SORTED_BY_QUARTER_SQL = f"""
SELECT order_id, customer_id, product_id, quantity, price, {date_sql()} AS order_date,
       CAST(quarter({date_sql()}) AS INTEGER) AS quarter
FROM order_rows ORDER BY quarter NULLS FIRST
"""


# --- Calendar trends ----------------------------------------------------------------


def year_month_sales(sales: DataFrame) -> DataFrame:
    """Lines, quantity and amount per calendar year-month, keeping years apart."""
    return sales.groupBy(order_year_month().alias("year_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(num("quantity")).alias("quantity"),
        money_total(money("price")).alias("sales_amount"),
    )


YEAR_MONTH_SALES_SQL = f"""
WITH {SALES_CTE}
SELECT strftime(odate, '%Y-%m') AS year_month, count(*) AS lines, sum(qty) AS quantity,
       {cents_sql('sum(amount)')} AS sales_amount
FROM sales GROUP BY 1
"""


def monthly_amounts(sales: DataFrame) -> DataFrame:
    """Exact amount per year-month of lines with a valid date (NULL when none is readable)."""
    dated = sales.select(order_year_month().alias("year_month"), money("price").alias("amount")).where(
        F.col("year_month").isNotNull()
    )
    return dated.groupBy("year_month").agg(F.sum("amount").alias("amount"))


def cumulative_sales_by_month(sales: DataFrame) -> DataFrame:
    """Monthly amount with the running total since the first month.

    The running total is a window over the monthly aggregate, which holds one
    row per calendar month, so its single window partition stays tiny.
    """
    monthly = monthly_amounts(sales).withColumn("amount", F.coalesce("amount", F.lit(0).cast("decimal(38,6)")))
    running = Window.orderBy("year_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select(
        "year_month",
        cents(F.col("amount")).alias("month_amount"),
        cents(F.sum("amount").over(running)).alias("cumulative_amount"),
    )


CUMULATIVE_SALES_BY_MONTH_SQL = f"""
WITH {SALES_CTE},
m AS (SELECT strftime(odate, '%Y-%m') AS year_month, coalesce(sum(amount), 0) AS amount
      FROM sales WHERE odate IS NOT NULL GROUP BY 1)
SELECT year_month, {cents_sql('amount')} AS month_amount,
       {cents_sql('sum(amount) OVER (ORDER BY year_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)')} AS cumulative_amount
FROM m
"""


def month_over_month_growth(sales: DataFrame) -> DataFrame:
    """Amount per year-month and its relative change against the previous calendar month.

    The previous month is matched by calendar (a missing month gives NULL),
    not by the previous row, so it is a join of the monthly aggregate with
    itself shifted by one month. Both sides hold one row per month.
    """
    monthly = monthly_amounts(sales)
    shifted = monthly.select(
        F.date_format(F.add_months(F.to_date(F.concat("year_month", F.lit("-01"))), 1), "yyyy-MM").alias(
            "year_month"
        ),
        F.col("amount").alias("previous"),
    )
    joined = monthly.join(shifted, "year_month", "left")
    growth = F.when(F.col("previous") != 0, (F.col("amount") - F.col("previous")).cast("double") / F.col("previous").cast("double"))
    return joined.select(
        "year_month",
        cents(F.col("amount")).alias("sales_amount"),
        cents(F.col("previous")).alias("previous_amount"),
        growth.cast("double").alias("growth"),
    )


MONTH_OVER_MONTH_GROWTH_SQL = f"""
WITH {SALES_CTE},
m AS (SELECT strftime(odate, '%Y-%m') AS year_month, sum(amount) AS amount
      FROM sales WHERE odate IS NOT NULL GROUP BY 1)
SELECT m.year_month, {cents_sql('m.amount')} AS sales_amount, {cents_sql('p.amount')} AS previous_amount,
       CASE WHEN p.amount <> 0 THEN CAST((m.amount - p.amount) AS DOUBLE) / CAST(p.amount AS DOUBLE) END AS growth
FROM m LEFT JOIN m p
  ON p.year_month = strftime(CAST(m.year_month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
"""


def top_products_per_month(sales: DataFrame, k: int = 3) -> DataFrame:
    """The k products with the largest amount in each calendar year-month.

    Ranked with ``row_number`` over the (year-month, product) aggregate, so
    every window partition holds at most one row per product.
    """
    dated = sales.select(
        order_year_month().alias("year_month"), "product_id", money("price").alias("amount")
    ).where(F.col("year_month").isNotNull() & F.col("product_id").isNotNull())
    per_product = dated.groupBy("year_month", "product_id").agg(F.sum("amount").alias("amount"))
    per_product = per_product.where(F.col("amount").isNotNull())
    ranking = Window.partitionBy("year_month").orderBy(F.desc("amount"), F.asc("product_id"))
    ranked = per_product.withColumn("rank", F.row_number().over(ranking)).where(F.col("rank") <= k)
    return ranked.select("year_month", "rank", "product_id", cents(F.col("amount")).alias("sales_amount"))


TOP_PRODUCTS_PER_MONTH_SQL = f"""
WITH {SALES_CTE},
p AS (SELECT strftime(odate, '%Y-%m') AS year_month, product_id, sum(amount) AS amount
      FROM sales WHERE odate IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2 HAVING sum(amount) IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY year_month ORDER BY amount DESC, product_id ASC) AS rank FROM p)
SELECT year_month, CAST(rank AS INTEGER) AS rank, product_id, {cents_sql('amount')} AS sales_amount
FROM r WHERE rank <= 3
"""


# --- Products, orders and customers ------------------------------------------------


def product_sales_summary(sales: DataFrame) -> DataFrame:
    """Per product text: lines, distinct orders, whole quantity, amount and price range."""
    amount = money("price")
    # Distinct orders are found by grouping by product and order first
    return in_parts(sales, ["product_id", "order_id"]).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        F.sum(whole("quantity")).alias("quantity"),
        money_total(amount).alias("sales_amount"),
        F.min(amount).cast("double").alias("min_price"),
        F.max(amount).cast("double").alias("max_price"),
    )


PRODUCT_SALES_SUMMARY_SQL = f"""
WITH {SALES_CTE}
SELECT product_id, count(*) AS lines, count(DISTINCT order_id) AS orders,
       CAST(sum({whole_sql('quantity')}) AS BIGINT) AS quantity,
       {cents_sql('sum(amount)')} AS sales_amount,
       CAST(min(amount) AS DOUBLE) AS min_price, CAST(max(amount) AS DOUBLE) AS max_price
FROM sales GROUP BY product_id
"""


def order_totals(sales: DataFrame) -> DataFrame:
    """One total per order, an order being the exact (order_id, customer_id) text pair."""
    return sales.groupBy("order_id", "customer_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(num("quantity")).alias("quantity"),
        money_total(money("price")).alias("order_amount"),
        F.min(strict_date("order_date")).alias("order_date"),
    )


ORDER_TOTALS_SQL = f"""
WITH {SALES_CTE}
SELECT order_id, customer_id, count(*) AS lines, sum(qty) AS quantity,
       {cents_sql('sum(amount)')} AS order_amount, min(odate) AS order_date
FROM sales GROUP BY order_id, customer_id
"""


def customer_monthly_sales(sales: DataFrame) -> DataFrame:
    """Lines and amount per customer key and year-month (NULL year-month for unreadable dates)."""
    keyed = sales.select(
        customer_key("customer_id").alias("customer_id"),
        order_year_month().alias("year_month"),
        money("price").alias("amount"),
    ).where(F.col("customer_id").isNotNull())
    return keyed.groupBy("customer_id", "year_month").agg(
        F.count(F.lit(1)).alias("lines"), money_total(F.col("amount")).alias("sales_amount")
    )


CUSTOMER_MONTHLY_SALES_SQL = f"""
WITH {SALES_CTE}
SELECT ckey AS customer_id, strftime(odate, '%Y-%m') AS year_month, count(*) AS lines,
       {cents_sql('sum(amount)')} AS sales_amount
FROM sales WHERE ckey IS NOT NULL GROUP BY 1, 2
"""


def customer_rfm(sales: DataFrame, as_of: str | None = None) -> DataFrame:
    """Recency, frequency and monetary value per customer key.

    ``as_of`` (a 'yyyy-MM-dd' date) defaults to the latest valid order date in
    the input, computed as a scalar subquery: one extra aggregate job whose
    single value is inlined, with no join.
    """
    keyed = sales.select(
        customer_key("customer_id").alias("customer_id"),
        strict_date("order_date").alias("d"),
        "order_id",
        money("price").alias("amount"),
    ).where(F.col("customer_id").isNotNull() & F.col("d").isNotNull())
    as_of_date = F.to_date(F.lit(as_of)) if as_of is not None else keyed.select(F.max("d")).scalar()
    per_customer = keyed.groupBy("customer_id").agg(
        F.max("d").alias("last_order_date"),
        F.count_distinct("order_id").alias("frequency"),
        money_total(F.col("amount")).alias("monetary"),
    )
    return per_customer.select(
        "customer_id",
        "last_order_date",
        F.datediff(as_of_date, F.col("last_order_date")).alias("recency_days"),
        "frequency",
        "monetary",
    )


CUSTOMER_RFM_SQL = f"""
WITH {SALES_CTE},
k AS (SELECT * FROM sales WHERE ckey IS NOT NULL AND odate IS NOT NULL)
SELECT ckey AS customer_id, max(odate) AS last_order_date,
       CAST(date_diff('day', max(odate), (SELECT max(odate) FROM k)) AS INTEGER) AS recency_days,
       count(DISTINCT order_id) AS frequency, {cents_sql('sum(amount)')} AS monetary
FROM k GROUP BY ckey
"""


def repeated_order_ids(sales: DataFrame) -> DataFrame:
    """Order numbers used with two or more customer keys; lines without a key count as one more customer."""
    keyed = sales.select("order_id", customer_key("customer_id").alias("k")).where(F.col("order_id").isNotNull())
    per_order = keyed.groupBy("order_id").agg(
        (F.count_distinct("k") + F.max(F.col("k").isNull().cast("int"))).alias("customers"),
        F.count(F.lit(1)).alias("lines"),
    )
    return per_order.where(F.col("customers") >= 2).withColumn("customers", F.col("customers").cast("bigint"))


REPEATED_ORDER_IDS_SQL = f"""
WITH k AS (SELECT order_id, {key_sql('customer_id')} AS k FROM order_rows WHERE order_id IS NOT NULL)
SELECT order_id, CAST(count(DISTINCT k) + max(CASE WHEN k IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS customers,
       count(*) AS lines
FROM k GROUP BY order_id
HAVING count(DISTINCT k) + max(CASE WHEN k IS NULL THEN 1 ELSE 0 END) >= 2
"""


def late_arriving_lines(sales: DataFrame, max_delay_days: int = 7) -> DataFrame:
    """Per order year-month: lines, lines loaded more than ``max_delay_days`` after the order date, largest delay."""
    dated = sales.select(
        strict_date("order_date").alias("d"), order_year_month().alias("year_month"), "loaded_at"
    ).where(F.col("d").isNotNull())
    delay = F.datediff(F.to_date("loaded_at"), F.col("d"))
    return (
        dated.withColumn("delay", delay)
        .groupBy("year_month")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(F.col("delay") > max_delay_days, True)).alias("late_lines"),
            F.max("delay").alias("max_delay"),
        )
    )


LATE_ARRIVING_LINES_SQL = f"""
WITH d AS (SELECT {date_sql()} AS d, loaded_at FROM order_rows),
x AS (SELECT d, CAST(date_diff('day', d, CAST(loaded_at AS DATE)) AS INTEGER) AS delay FROM d WHERE d IS NOT NULL)
SELECT strftime(d, '%Y-%m') AS year_month, count(*) AS lines, count(*) FILTER (WHERE delay > 7) AS late_lines,
       max(delay) AS max_delay
FROM x GROUP BY 1
"""


# --- Runners over a folder of tables -----------------------------------------------


def run_avg_quantity_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return avg_quantity_per_product(tables.order_rows(spark, data_dir))


def run_monthly_sales_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_sales_amount(tables.order_rows(spark, data_dir))


def run_quarterly_sales_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarterly_sales_amount(tables.order_rows(spark, data_dir))


def run_sales_period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_period_totals(tables.order_rows(spark, data_dir))


def run_monthly_sales_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_sales_quantity(tables.order_rows(spark, data_dir))


def run_quarterly_sales_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarterly_sales_quantity(tables.order_rows(spark, data_dir))


def run_top_product_by_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_product_by_quantity(tables.order_rows(spark, data_dir))


def run_top_product_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_product_by_price(tables.order_rows(spark, data_dir))


def run_sales_sorted_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_sorted_by_month(tables.order_rows(spark, data_dir))


def run_sales_sorted_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_sorted_by_quarter(tables.order_rows(spark, data_dir))


def run_year_month_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return year_month_sales(tables.order_rows(spark, data_dir))


def run_cumulative_sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return cumulative_sales_by_month(tables.order_rows(spark, data_dir))


def run_month_over_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return month_over_month_growth(tables.order_rows(spark, data_dir))


def run_top_products_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_products_per_month(tables.order_rows(spark, data_dir))


def run_product_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_sales_summary(tables.order_rows(spark, data_dir))


def run_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_totals(tables.order_rows(spark, data_dir))


def run_customer_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_monthly_sales(tables.order_rows(spark, data_dir))


def run_customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_rfm(tables.order_rows(spark, data_dir))


def run_repeated_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeated_order_ids(tables.order_rows(spark, data_dir))


def run_late_arriving_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_arriving_lines(tables.order_rows(spark, data_dir))
