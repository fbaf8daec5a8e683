"""Values worked out by hand, and tables that survive failures."""

import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from retail_insights.functions.parsing import key_bigint, mean_cents, money, strict_date, whole
from retail_insights.functions.text import normalize_timestamp
from retail_insights.plans import sales_reports
from retail_insights.sources.catalog import ensure_database, save_table, table_name

from .conftest import sales_frame


def test_failed_overwrite_keeps_the_old_table(spark, scratch):
    ensure_database(spark, "keeps", f"{scratch}/keeps")
    name = table_name("keeps", "t")
    save_table(spark.range(3), name)
    broken = spark.range(5).select(F.when(F.col("id") < 4, F.col("id")).otherwise(F.raise_error(F.lit("made up"))).alias("id"))
    with pytest.raises(PySparkException):
        save_table(broken, name)
    assert spark.table(name).count() == 3
    with pytest.raises(ValueError):
        save_table(spark.range(0), name, allow_empty=False)
    assert spark.table(name).count() == 3
    # A table may be replaced by a result computed from itself
    assert save_table(spark.table(name).where("id > 0"), name).count() == 2


def test_mean_decides_the_half_cent_exactly(spark):
    rows = [("123.450000", 10, 12.35), ("-123.450000", 10, -12.35), ("246912.340000", 20001, 12.34), ("1.000000", 0, None), ("0.010000", 3, 0.0)]
    # 20,001 lines with a mean just below 12.345
    rows.append(("246912.344999", 20001, 12.34))
    frame = spark.createDataFrame([(a, n) for a, n, _ in rows], "a string, n long")
    found = [r[0] for r in frame.select(mean_cents(F.col("a").cast("decimal(34,6)"), F.col("n"))).collect()]
    assert found == [w for *_, w in rows]


def test_readers_reject_line_ends_tabs_and_other_digits(spark):
    texts = ["12\n", "\t12", "१२", "2.9999999999", "-2.9999999999", "1.5e1", " 4 ", "2023-01-05\n", "2023-01-05", "1672531200000\n"]
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = frame.select(key_bigint("t"), whole("t"), money("t"), strict_date("t"), normalize_timestamp(F.col("t"))).collect()
    assert [r[0] for r in rows] == [None] * 6 + [4, None, None, None]
    assert [r[1] for r in rows] == [None, None, None, 2, -2, 15, 4, None, None, None]
    assert [r[2] is None for r in rows] == [True] * 3 + [False] * 4 + [True] * 3
    assert [r[3] for r in rows] == [None] * 8 + [datetime.date(2023, 1, 5), None]
    assert rows[9][4] == texts[9]


def test_growth_keeps_all_digits(spark):
    stamp = datetime.datetime(2023, 3, 1)
    lines = [("1", "1", "1", "1", "3.00", "2023-01-05", "f", stamp), ("2", "1", "1", "1", "4.00", "2023-02-05", "f", stamp)]
    rows = sales_reports.month_over_month_growth(sales_frame(spark, lines)).orderBy("year_month").collect()
    assert rows[1]["growth"] == pytest.approx(1 / 3, rel=1e-14)
