"""Groupings of nearly distinct rows are shuffled in bounded parts before anything is combined."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from retail_insights.operators.parts import in_parts
from retail_insights.plans import curated_sales, quality, sales_reports

from .test_plans import plan_text


def made_up_sales(spark):
    """3000 lines, a third of them copies in other files, some without product or price."""
    text = lambda e: F.expr(e).cast("string")
    return spark.range(3000).select(
        text("id % 2000").alias("order_id"), text("id % 2000 % 70").alias("customer_id"),
        text("nullif(id % 2000 % 9, 4)").alias("product_id"), text("1 + id % 2000 % 3").alias("quantity"),
        text("nullif(id % 2000 % 50, 7)").alias("price"), F.lit("2024-01-01").alias("order_date"),
        F.concat(F.lit("incoming/"), text("id div 500")).alias("file_name"),
        F.expr("timestampadd(HOUR, cast(id div 500 as int), timestamp_ntz'2024-01-02 03:00:00')").alias("loaded_at"),
    )


def newer_layout(sales):
    return sales.where("order_id < 900").withColumns({c: F.lit("x") for c in ("channel", "store_code", "discount")})


def test_parts_grow_with_the_rows_and_keep_equal_keys_together(spark):
    rows = spark.range(6000).select((F.col("id") % 3000).alias("k"), F.lit(None).cast("string").alias("none"))
    dealt = in_parts(rows, ["k", "none"], rows_each=500)
    tasks = dealt.groupBy(F.spark_partition_id().alias("task")).agg(F.count(F.lit(1)).alias("n"), F.count_distinct("k").alias("keys")).collect()
    assert len(tasks) == 12 and max(r["n"] for r in tasks) < 1000
    assert sum(r["keys"] for r in tasks) == 3000
    assert in_parts(rows, ["k"], rows_each=6000) is rows


@pytest.mark.parametrize(
    "module, report",
    [
        (sales_reports, sales_reports.product_sales_summary),
        (quality, quality.dedup_sales_rows),
        (quality, quality.duplicate_sale_rows),
        (curated_sales, lambda sales: curated_sales.checked_sales(sales, newer_layout(sales))),
    ],
)
def test_reports_in_parts_give_the_same_rows(spark, monkeypatch, module, report):
    sales = made_up_sales(spark)
    whole = report(sales)
    monkeypatch.setattr(module, "in_parts", partial(in_parts, rows_each=1000))
    parted = report(sales)
    assert "REPARTITION_BY_NUM" in plan_text(parted)
    assert sorted(map(repr, parted.collect())) == sorted(map(repr, whole.collect()))
