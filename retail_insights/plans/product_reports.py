"""Reports on the product range: what each category sells and what is bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parsing import cents, key_bigint, money, num
from ..functions.text import blank_to_other
from ..sources import tables
from .sql_parts import SALES_CTE, cents_sql, key_sql


def sales_by_category(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, quantity and amount per product category, every line counted.

    Lines without a readable product number, of a product missing from the catalogue or of one
    without a category count as 'Other'. Lines are added up per product before they meet the
    catalogue, so a bestseller sends one row per task.
    """
    per_product = sales.groupBy(key_bigint("product_id").alias("product_id")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(num("quantity")).alias("quantity"), F.sum(money("price")).alias("amount")
    )
    joined = per_product.join(products.select("product_id", "category"), "product_id", "left")
    return joined.groupBy(blank_to_other(F.col("category")).alias("category")).agg(
        F.sum("lines").alias("lines"), F.sum("quantity").alias("quantity"), cents(F.sum("amount")).alias("sales_amount")
    )


SALES_BY_CATEGORY_SQL = f"""
WITH {SALES_CTE}
SELECT coalesce(nullif(p.category, ''), 'Other') AS category, count(*) AS lines, sum(s.qty) AS quantity,
       {cents_sql('sum(s.amount)')} AS sales_amount
FROM sales s LEFT JOIN products p ON p.product_id = {key_sql('s.product_id')}
GROUP BY 1
"""


def products_bought_together(sales: DataFrame) -> DataFrame:
    """Pairs of products that share an order, with the orders of both and of each, and their lift.

    An order is an order number of one customer, as numbers are reused. Lift above 1 means that
    the pair is bought together more often than by chance. A product counts once per order, so
    repeated lines change nothing. Lines are shuffled once, by order; both sides of the pairing
    read that shuffle.
    """
    order = F.struct("order_id", "customer_id").alias("order")
    baskets = sales.where(F.col("product_id").isNotNull()).select(order, "product_id").repartition("order").distinct()
    left = baskets.select("order", F.col("product_id").alias("product_a"))
    right = baskets.select("order", F.col("product_id").alias("product_b"))
    pairs = left.join(right, "order").where("product_a < product_b").groupBy("product_a", "product_b")
    per_product = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    total = baskets.select("order").distinct().agg(F.count(F.lit(1))).scalar()
    return (
        pairs.agg(F.count(F.lit(1)).alias("orders"))
        .join(per_product.toDF("product_a", "orders_a"), "product_a")
        .join(per_product.toDF("product_b", "orders_b"), "product_b")
        .select(
            *("product_a", "product_b", "orders", "orders_a", "orders_b"),
            (F.col("orders").cast("double") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"),
        )
    )


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH baskets AS (SELECT DISTINCT order_id, customer_id, product_id FROM order_rows WHERE product_id IS NOT NULL),
     totals AS (SELECT product_id, count(*) AS orders FROM baskets GROUP BY 1),
     pairs AS (
       SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
       FROM baskets a JOIN baskets b
         ON a.order_id = b.order_id AND a.customer_id IS NOT DISTINCT FROM b.customer_id AND a.product_id < b.product_id
       GROUP BY 1, 2)
SELECT product_a, product_b, p.orders, a.orders AS orders_a, b.orders AS orders_b,
       CAST(p.orders AS DOUBLE) * (SELECT count(*) FROM (SELECT DISTINCT order_id, customer_id FROM baskets))
         / (CAST(a.orders AS DOUBLE) * b.orders) AS lift
FROM pairs p JOIN totals a ON a.product_id = product_a JOIN totals b ON b.product_id = product_b
"""


def run_sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_by_category(tables.order_rows(spark, data_dir), tables.products(spark, data_dir))


def run_products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return products_bought_together(tables.order_rows(spark, data_dir))
