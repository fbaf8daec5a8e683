"""Results that must not depend on how Spark runs them, and totals that must agree."""

import os

import pytest

from retail_insights.plans import customer_reports, quality, sales_reports, weather_reports

from .sql_compare import rows

RUNNERS = [
    sales_reports.run_monthly_sales_amount,
    sales_reports.run_top_products_per_month,
    customer_reports.run_sales_per_customer,
    customer_reports.run_customer_order_stats,
    weather_reports.run_sales_by_weather,
    weather_reports.run_join_weather,
    quality.run_dedup_sales_rows,
    quality.run_column_quality_profile,
]


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "odd")


@pytest.mark.parametrize("runner", RUNNERS, ids=[r.__name__ for r in RUNNERS])
def test_same_rows_with_other_partitioning_and_without_ansi(spark, folder, runner):
    baseline = rows(runner(spark, folder).collect())
    settings = {"spark.sql.shuffle.partitions": "3", "spark.sql.ansi.enabled": "false", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        other = rows(runner(spark, folder).collect())
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert other == baseline


def test_monthly_amounts_add_up_to_quarters(spark, folder):
    monthly = {r["month"]: r["total_sales_monthly"] for r in sales_reports.run_monthly_sales_amount(spark, folder).collect()}
    quarterly = {r["quarter"]: r["total_sales_quarterly"] for r in sales_reports.run_quarterly_sales_amount(spark, folder).collect()}
    for q in (1, 2, 3, 4):
        months = [monthly.get(m) for m in range(3 * q - 2, 3 * q + 1) if monthly.get(m) is not None]
        assert quarterly.get(q) == pytest.approx(sum(months), abs=0.02)
    assert quarterly.get(None) == monthly.get(None)


def test_monthly_quantities_add_up_to_quarters(spark, folder):
    monthly = {r["month"]: r["total_sales_monthly"] for r in sales_reports.run_monthly_sales_quantity(spark, folder).collect()}
    quarterly = {r["quarter"]: r["total_sales_quarterly"] for r in sales_reports.run_quarterly_sales_quantity(spark, folder).collect()}
    for q in (1, 2, 3, 4):
        assert quarterly[q] == pytest.approx(sum(monthly[m] for m in range(3 * q - 2, 3 * q + 1)))


def test_weather_join_keeps_the_user_sales_row_count(spark, folder):
    assert weather_reports.run_join_weather(spark, folder).count() == customer_reports.run_join_customer_sales(spark, folder).count()
