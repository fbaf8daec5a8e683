"""The skew-safe user-sales join equals a plain left outer join, hot customer included."""

import datetime

from pyspark.sql import functions as F

from retail_insights.functions.parsing import customer_key
from retail_insights.operators.joins import spread_join, users_left_join_sales
from retail_insights.operators.latest import latest_per_key

from .sql_compare import rows


def test_matches_plain_left_join_with_a_hot_key(spark):
    users = spark.createDataFrame([(i, f"u{i}") for i in range(1, 40)], "id bigint, name string")
    # Customer 1 holds a third of the lines; some lines name nobody, some cannot be read.
    texts = ["1"] * 300 + [str(i % 45) for i in range(600)] + [" 7", "7.0", "", None, "-3", "99999999999999999999"]
    sales = spark.createDataFrame([(t, str(n)) for n, t in enumerate(texts)], "customer_id string, order_id string")
    got = users_left_join_sales(users, sales, ["id", "name"], ["customer_id", "order_id"])
    keyed = sales.withColumn("k", customer_key("customer_id"))
    want = users.join(keyed, users.id == keyed.k, "left").select("id", "name", "customer_id", "order_id")
    assert rows(got.collect()) == rows(want.collect())
    assert got.where("id = 1").count() == 300 + len([t for t in texts[300:] if t == "1"])


def test_latest_per_key_keeps_one_row_per_key(spark):
    t = datetime.datetime(2024, 1, 1)
    later = t + datetime.timedelta(days=1)
    df = spark.createDataFrame(
        [(1, "a", t), (1, "b", later), (1, "b", later), (2, "c", t), (None, "d", t)], "id bigint, v string, at timestamp_ntz"
    )
    got = {r["id"]: r["v"] for r in latest_per_key(df, ["id"], "at").collect()}
    assert got == {1: "b", 2: "c", None: "d"}


def test_latest_per_key_with_expression_keys(spark):
    df = spark.createDataFrame([("1.50", 1), ("1.5", 2), ("2", 3)], "lat string, n int")
    out = latest_per_key(df, [F.col("lat").cast("decimal(9,4)")], "n", key_names=["k"])
    assert {float(r["k"]): r["n"] for r in out.collect()} == {1.5: 2, 2.0: 3}


def test_hot_and_missing_keys_are_dealt_over_tasks(spark):
    """Half of the users share a place and a quarter have none; no task gets all of either."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        place = F.when(F.col("id") % 4 < 2, F.lit(7)).when(F.col("id") % 4 == 2, F.col("id"))
        users = spark.range(20000).withColumn("place", place.cast("bigint"))
        labels = spark.createDataFrame([(7, "Rain"), (2, "Snow")], "place long, label string")
        joined = spread_join(users, labels, ["place"], ["id"])
        tasks = joined.groupBy("label", "place", F.spark_partition_id().alias("task")).count().collect()
        rain = [r["count"] for r in tasks if r["label"] == "Rain"]
        none = [r["count"] for r in tasks if r["place"] is None]
        assert sum(rain) == 10000 and max(rain) < 5000
        assert sum(none) == 5000 and max(none) < 2500
        assert sum(r["count"] for r in tasks) == 20000 and sum(r["count"] for r in tasks if r["label"] == "Snow") == 1
        assert spread_join(users, labels, ["place"], ["id"], "inner").count() == 10001
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
