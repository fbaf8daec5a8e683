"""Sales lines priced far above what their product usually costs.

A handful of mistyped prices can make up most of a month's reported amount. The usual price of a product is
the median of its amounts above 0, so such errors do not move it. Lines are first counted per product and
amount; the median is found on these counts, and only the suspect amounts meet the lines again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.parsing import cents, money, order_year_month
from ..operators.joins import spread_join
from ..sources import tables
from .sql_parts import SALES_CTE, cents_sql

FACTOR = 100
PRICED = ["product_id", "_amount"]


def suspect_amounts(priced: DataFrame, factor: int = FACTOR) -> DataFrame:
    """Amounts of a product that are more than ``factor`` times its usual price, with that price.

    A task sorts the distinct amounts of a product, not its lines.
    """
    counts = priced.groupBy(*PRICED).agg(F.count(F.lit(1)).alias("lines"))
    product = Window.partitionBy("product_id")
    paid = F.when(F.col("_amount") > 0, F.col("lines"))
    ranked = counts.withColumns({"up_to": F.sum(paid).over(product.orderBy("_amount")), "all": F.sum(paid).over(product)})
    upper_half = (F.col("_amount") > 0) & (F.col("up_to") * 2 >= F.col("all"))
    usual = F.min(F.when(upper_half, F.col("_amount"))).over(product)
    return ranked.select(*PRICED, usual.alias("_usual")).where(F.abs("_amount") > F.col("_usual") * factor)


def suspect_prices(sales: DataFrame, factor: int = FACTOR) -> DataFrame:
    """Lines whose amount, taken without its sign, is more than ``factor`` times the product's usual price.

    All columns stay as they are; ``usual_price`` is added. Lines without a product or a readable price, and
    those of products never sold above 0, are not listed. Repeated lines count as often as they occur.
    """
    priced = sales.withColumn("_amount", money("price")).where(F.col("product_id").isNotNull() & F.col("_amount").isNotNull())
    found = spread_join(priced, suspect_amounts(priced, factor), PRICED, sales.columns, "inner")
    return found.select(*sales.columns, F.col("_usual").cast("double").alias("usual_price"))


SUSPECT_PRICES_SQL = f"""
WITH {SALES_CTE},
ranked AS (SELECT product_id, amount, row_number() OVER (PARTITION BY product_id ORDER BY amount) AS place,
                  count(*) OVER (PARTITION BY product_id) AS n
           FROM sales WHERE product_id IS NOT NULL AND amount > 0),
usual AS (SELECT product_id, amount AS usual FROM ranked WHERE place = (n + 1) // 2)
SELECT s.order_id, s.customer_id, s.product_id, s.quantity, s.price, s.order_date, s.file_name, s.loaded_at,
       CAST(u.usual AS DOUBLE) AS usual_price
FROM sales s JOIN usual u ON s.product_id = u.product_id WHERE abs(s.amount) > {FACTOR} * u.usual
"""


def monthly_sales_without_suspects(sales: DataFrame, factor: int = FACTOR) -> DataFrame:
    """Sales amount per year-month with and without suspect lines, and how many lines those are.

    Lines without a valid order date form the row whose ``year_month`` is NULL.
    """
    month, amount = order_year_month().alias("year_month"), money("price")
    every = sales.groupBy(month).agg(F.sum(amount).alias("amount"))
    suspect = suspect_prices(sales, factor).groupBy(month).agg(F.count(F.lit(1)).alias("suspect_lines"), F.sum(amount).alias("suspect"))
    both = every.join(suspect.withColumnRenamed("year_month", "_month"), F.col("year_month").eqNullSafe(F.col("_month")), "left")
    return both.select(
        "year_month",
        cents(F.col("amount")).alias("sales_amount"),
        cents(F.col("amount") - F.coalesce("suspect", F.lit(0))).alias("sales_amount_without_suspects"),
        F.coalesce("suspect_lines", F.lit(0)).alias("suspect_lines"),
    )


MONTHLY_SALES_WITHOUT_SUSPECTS_SQL = f"""
WITH suspects AS ({SUSPECT_PRICES_SQL}), {SALES_CTE},
usual AS (SELECT DISTINCT product_id, usual_price FROM suspects),
marked AS (SELECT strftime(s.odate, '%Y-%m') AS year_month, s.amount,
                  u.product_id IS NOT NULL AND s.amount IS NOT NULL AND abs(s.amount) > {FACTOR} * CAST(u.usual_price AS DECIMAL(24,6)) AS suspect
           FROM sales s LEFT JOIN usual u ON s.product_id = u.product_id)
SELECT year_month, {cents_sql('sum(amount)')} AS sales_amount,
       {cents_sql('sum(CASE WHEN suspect THEN 0 ELSE amount END)')} AS sales_amount_without_suspects,
       count(*) FILTER (suspect) AS suspect_lines
FROM marked GROUP BY 1
"""


def run_suspect_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return suspect_prices(tables.order_rows(spark, data_dir))


def run_monthly_sales_without_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_sales_without_suspects(tables.order_rows(spark, data_dir))
