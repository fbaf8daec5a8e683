"""Refunds and the purchases they belong to.

The export marks a refund by a negative price and does not name the purchase. The customer's latest purchase
of the same product up to the day of the refund is taken for it. Purchases matter by their day alone, so
both sides are reduced to one row per customer, product and day before they are put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.parsing import customer_key, money, strict_date
from ..sources import tables
from .sql_parts import SALES_CTE

BOUGHT = ["customer_id", "product_id"]
SALE_TEXT = ["order_id", "customer_id", "product_id", "quantity", "price", "order_date"]


def match_refunds(sales: DataFrame) -> DataFrame:
    """One row per refund with the day of the matching purchase and the days in between.

    Both are NULL for a refund without an earlier purchase, and one purchase may match several refunds. A line
    delivered more than once counts once. Lines without a readable customer, date or price, or without a
    product, take no part.
    """
    amount, day = money("price"), strict_date("order_date")
    readable = customer_key().isNotNull() & F.col("product_id").isNotNull() & day.isNotNull()
    lines = sales.select(*SALE_TEXT).where(readable & (amount != 0))
    bought_or_returned = lines.groupBy(customer_key().alias("customer_id"), "product_id", day.alias("refund_date")).agg(
        F.max(amount > 0).alias("bought"), F.max(amount < 0).alias("returned")
    )
    so_far = Window.partitionBy(*BOUGHT).orderBy("refund_date")
    latest = F.max(F.when(F.col("bought"), F.col("refund_date"))).over(so_far)
    days = bought_or_returned.withColumn("purchase_date", latest).where("returned").drop("bought", "returned")
    refunds = lines.where(amount < 0).distinct().select(
        customer_key().alias("customer_id"), "product_id", "order_id", day.alias("refund_date"), (-amount).cast("double").alias("refund_amount")
    )
    matched = refunds.join(days, [*BOUGHT, "refund_date"])
    return matched.select(
        *BOUGHT, "order_id", "refund_date", "refund_amount", "purchase_date", F.date_diff("refund_date", "purchase_date").alias("days_after")
    )


MATCH_REFUNDS_SQL = f"""
WITH {SALES_CTE},
lines AS (SELECT DISTINCT order_id, customer_id, product_id, quantity, price, order_date, ckey, odate, amount
          FROM sales WHERE ckey IS NOT NULL AND product_id IS NOT NULL AND odate IS NOT NULL),
purchases AS (SELECT DISTINCT ckey, product_id, odate FROM lines WHERE amount > 0)
SELECT r.ckey AS customer_id, r.product_id, r.order_id, r.odate AS refund_date, CAST(-r.amount AS DOUBLE) AS refund_amount,
       p.odate AS purchase_date, r.odate - p.odate AS days_after
FROM (SELECT * FROM lines WHERE amount < 0) r
ASOF LEFT JOIN purchases p ON r.ckey = p.ckey AND r.product_id = p.product_id AND r.odate >= p.odate
"""


def run_match_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    return match_refunds(tables.order_rows(spark, data_dir))
