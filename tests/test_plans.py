"""Plan shapes that keep the reports cheap on large inputs."""

import contextlib
import io
import os
import re

import pytest
from pyspark.sql import functions as F

from retail_insights.plans import customer_reports, quality, recommendations, sales_reports, weather_reports


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def read_schemas(text: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<.*>)", text)


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_scans_read_only_the_columns_used(spark, folder):
    text = plan_text(sales_reports.run_monthly_sales_amount(spark, folder))
    assert read_schemas(text) == ["struct<price:string,order_date:string>"]
    text = plan_text(customer_reports.run_sales_per_customer(spark, folder))
    users = [s for s in read_schemas(text) if "fetched_at" in s]
    assert users == ["struct<id:bigint,name:string,fetched_at:timestamp_ntz>"]


def test_weather_reports_read_only_coordinates_of_users(spark, folder):
    text = plan_text(weather_reports.run_sales_by_weather(spark, folder))
    users = [s for s in read_schemas(text) if "fetched_at" in s and "id:bigint" in s]
    assert users and all("street" not in s and "company" not in s for s in users)


def test_aggregates_combine_before_the_shuffle(spark, folder):
    text = plan_text(customer_reports.run_sales_per_customer(spark, folder))
    assert "partial_sum" in text
    text = plan_text(customer_reports.run_customer_order_stats(spark, folder))
    assert "partial_count" in text


@pytest.mark.parametrize(
    "runner",
    [
        sales_reports.run_monthly_sales_amount,
        sales_reports.run_top_products_per_month,
        customer_reports.run_flat_customer_sales,
        weather_reports.run_join_weather,
        quality.run_column_quality_profile,
        quality.run_dedup_sales_rows,
    ],
)
def test_reports_stay_on_the_jvm(spark, folder, runner):
    text = plan_text(runner(spark, folder))
    assert "PythonUDF" not in text and "EvalPython" not in text


def test_month_sort_spreads_each_month(spark, folder):
    text = plan_text(sales_reports.run_sales_sorted_by_month(spark, folder))
    assert "rangepartitioning(month" in text and "xxhash64" in text


def test_no_join_is_forced_to_broadcast(spark, folder):
    for runner in [customer_reports.run_join_customer_sales, weather_reports.run_sales_by_weather]:
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            runner(spark, folder).explain(extended=True)
        assert "strategy=broadcast" not in out.getvalue()


def test_hot_customer_is_split_across_tasks(spark, tmp_path):
    """A customer with 30% of the lines is spread over tasks, with stored users fetched several times."""
    from retail_insights.operators.joins import users_left_join_sales
    from retail_insights.operators.users import current_users

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        hot = F.when(F.col("id") % 10 < 3, F.lit("1")).otherwise((F.col("id") % 2000).cast("string"))
        spark.range(200000).select(hot.alias("customer_id"), F.col("id").cast("string").alias("order_id")).write.parquet(
            f"{tmp_path}/sales"
        )
        stamp = F.timestamp_add("DAY", F.col("id") % 3, F.lit("2024-01-01 00:00:00").cast("timestamp_ntz"))
        spark.range(6000).select(
            F.expr("id div 3 + 1").alias("id"), F.col("id").cast("string").alias("name"), stamp.alias("fetched_at")
        ).write.parquet(f"{tmp_path}/users")
        users, sales = spark.read.parquet(f"{tmp_path}/users"), spark.read.parquet(f"{tmp_path}/sales")
        joined = users_left_join_sales(current_users(users, "name"), sales, ["id", "name"], ["customer_id", "order_id"])
        tasks = joined.groupBy("id", F.spark_partition_id().alias("task")).count().collect()
        assert sum(r["count"] for r in tasks if r["id"] == 1) == 60000
        assert max(r["count"] for r in tasks if r["id"] == 1) < 20000
        assert {r["name"] for r in joined.where("id = 1").select("name").distinct().collect()} == {"2"}
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


@pytest.mark.parametrize("build", [recommendations.recommend_products])
def test_models_read_the_sales_once(spark, tmp_path, build):
    """Neither the model nor its result goes back to the sales lines."""
    text = lambda e: F.expr(e).cast("string")
    spark.range(2000).select(
        text("id").alias("order_id"), text("id * id % 101").alias("customer_id"), text("id % 37").alias("product_id"),
        text("id % 50").alias("price"), text("date_add(date'2024-01-01', cast(id % 90 as int))").alias("order_date"),
    ).write.parquet(f"{tmp_path}/sales")
    sales = spark.read.parquet(f"{tmp_path}/sales")
    assert read_schemas(plan_text(sales)) and read_schemas(plan_text(build(sales))) == []
