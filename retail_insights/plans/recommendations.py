"""Products that a customer has not bought yet but similar customers buy.

Who bought what is factorised with Spark's alternating least squares for implicit ratings: customers and
products get a few factors each, and their product tells how well they fit.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.parsing import key_int
from ..sources import tables
from ..sources.catalog import detached


def purchases(sales: DataFrame) -> DataFrame:
    """How many lines each customer has of each product. Keys must fit 32 bits; lines with other text are left out."""
    keyed = sales.select(key_int("customer_id").alias("customer_id"), key_int("product_id").alias("product_id"))
    return keyed.dropna().groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).alias("lines"))


def recommend_products(sales: DataFrame, most: int = 10, factors: int = 16, regularisation: float = 0.1, confidence: float = 5.0) -> DataFrame:
    """Up to ``most`` products per customer, best first: ``customer_id, rank, product_id, score``.

    Customers with more purchases are asked for longer lists, since what they have bought is taken out. They
    are handled in classes, each with up to four times the purchases of the one before, so lists stay in
    proportion to purchases. Repeated lines raise the weight of a product. Purchases are counted once and
    kept in the session's checkpoint folder, since the model and every class of customers read them.
    """
    bought = detached(purchases(sales))
    if bought.isEmpty():
        return bought.sparkSession.createDataFrame([], "customer_id int, rank int, product_id int, score float")
    als = ALS(
        userCol="customer_id", itemCol="product_id", ratingCol="lines", implicitPrefs=True,
        rank=factors, regParam=regularisation, alpha=confidence, maxIter=8, seed=7,
    )
    model = als.fit(bought)
    sizes = bought.groupBy("customer_id").agg(F.count(F.lit(1)).alias("products"))
    largest = sizes.agg(F.max("products")).first()[0]
    lists, low, high = [], 0, 16
    while low < largest:
        customers = sizes.where((F.col("products") > low) & (F.col("products") <= high)).select("customer_id")
        lists.append(model.recommendForUserSubset(customers, most + high))
        low, high = high, 4 * high
    fits = reduce(DataFrame.unionByName, lists).select("customer_id", F.inline("recommendations"))
    new = fits.join(bought, ["customer_id", "product_id"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("customer_id").orderBy(F.desc("rating"), "product_id"))
    return new.withColumn("rank", rank).where(F.col("rank") <= most).select("customer_id", "rank", "product_id", F.col("rating").alias("score"))


def run_recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend_products(tables.order_rows(spark, data_dir))
