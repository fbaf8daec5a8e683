"""How likely each customer is to buy again soon.

A customer's buying so far is summed up on a given day: how long ago the last purchase was, how many days with
a purchase lie in the last months, and how long the customer has been known. Looking back from earlier days, what
happened next is already known; a logistic regression learns from those days and is applied to the day asked for.
"""

from __future__ import annotations

import datetime
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parsing import customer_key, strict_date
from ..sources import tables

RECENT_DAYS = [30, 60, 120, 240]
HABITS = ["since_last", "known_for", "every", *[f"last_{n}" for n in RECENT_DAYS]]


def buying_habits(days: DataFrame, seen_from: Column, horizon_days: int) -> DataFrame:
    """Habits of each customer as of each day in the array ``seen_from``, from purchases up to that day.

    ``days`` holds one row per customer and day with a purchase. ``bought`` tells whether one followed within the
    horizon; it means nothing where the horizon reaches beyond the rows given.
    """
    seen = days.withColumn("as_of", F.explode(seen_from)).withColumn("ago", F.date_diff("as_of", "day"))
    past = F.when(F.col("ago") >= 0, F.col("ago"))
    counts = {f"last_{n}": F.log1p(F.count_if(past < n)) for n in RECENT_DAYS}
    habits = seen.groupBy("customer_id", "as_of").agg(
        F.log1p(F.min(past)).alias("since_last"),
        F.log1p(F.max(past)).alias("known_for"),
        F.log(F.count(past) / (F.max(past) + 30)).alias("every"),
        *[c.alias(name) for name, c in counts.items()],
        F.max((F.col("ago") < 0) & (F.col("ago") >= -horizon_days)).cast("double").alias("bought"),
    )
    return habits.where(F.col("since_last").isNotNull())


def predict_repeat_buyers(
    sales: DataFrame, horizon_days: int = 60, as_of: datetime.date | None = None, lessons: int = 3
) -> DataFrame:
    """``customer_id, buy_probability`` for everyone who bought on or before ``as_of``.

    The probability is that of a purchase after ``as_of`` and at most ``horizon_days`` later. By default ``as_of``
    lies one horizon before the latest order date, so that the estimate can be held against what happened. Purchases
    after ``as_of`` are never looked at. The model learns from ``lessons`` earlier days, one horizon apart; if
    nobody had bought by then, every probability is 0.5.
    """
    bought = sales.select(customer_key().alias("customer_id"), strict_date("order_date").alias("day")).dropna()
    if as_of is None:
        latest = bought.agg(F.max("day")).first()[0]
        as_of = (latest or datetime.date(1970, 1, 1)) - datetime.timedelta(days=horizon_days)
    days = bought.where(F.col("day") <= F.lit(as_of)).distinct()
    earlier = [as_of - datetime.timedelta(days=horizon_days * n) for n in range(1, lessons + 1)]
    vector = VectorAssembler(inputCols=HABITS, outputCol="habits")
    examples = vector.transform(buying_habits(days, F.array(*map(F.lit, earlier)), horizon_days))
    now = buying_habits(days, F.array(F.lit(as_of)), horizon_days)
    if examples.isEmpty():
        return now.select("customer_id", F.lit(0.5).alias("buy_probability"))
    model = LogisticRegression(featuresCol="habits", labelCol="bought", regParam=1e-3, maxIter=50).fit(examples.select("habits", "bought"))
    # Applied as plain columns: the fitted model refers to its session, which tasks cannot be sent once it holds an Observation
    weighted = [F.col(habit) * weight for habit, weight in zip(HABITS, model.coefficients.toArray().tolist())]
    total = reduce(Column.__add__, weighted, F.lit(float(model.intercept)))
    return now.select("customer_id", (1 / (1 + F.exp(-total))).alias("buy_probability"))


def run_predict_repeat_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    return predict_repeat_buyers(tables.order_rows(spark, data_dir))
