"""Lenient readers of the sales text: every odd value becomes NULL or a sensible number."""

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from retail_insights.functions.parsing import customer_key, key_int, money, num, strict_date, whole

CASES = [
    # text, customer key, money, num, whole
    ("12", 12, Decimal("12"), 12.0, 12),
    ("+12", 12, Decimal("12"), 12.0, 12),
    (" 12", 12, Decimal("12"), 12.0, 12),
    ("12.0", None, Decimal("12"), 12.0, 12),
    ("1e2", None, Decimal("100"), 100.0, 100),
    ("-1.7", None, Decimal("-1.7"), -1.7, -1),
    ("3.5", None, Decimal("3.5"), 3.5, 3),
    ("10000000000000", 10000000000000, Decimal("10000000000000"), 1e13, None),
    ("$12.50", None, None, None, None),
    ("12,99", None, None, None, None),
    ("N/A", None, None, None, None),
    ("two", None, None, None, None),
    ("", None, None, None, None),
    (None, None, None, None, None),
    ("1d", None, None, None, None),
    ("NaN", None, None, None, None),
    ("0042", 42, Decimal("42"), 42.0, 42),
    ("99999999999999999999", None, None, 1e20, None),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "s string")
    out = df.select(
        "s",
        customer_key("s").alias("key"),
        money("s").alias("money"),
        num("s").alias("num"),
        whole("s").alias("whole"),
    ).collect()
    return {r["s"]: r for r in out}


@pytest.mark.parametrize("text,key,amount,number,integer", CASES)
def test_readers(parsed, text, key, amount, number, integer):
    row = parsed[text]
    assert row["key"] == key
    assert (row["money"] is None and amount is None) or row["money"] == amount
    assert row["num"] == number
    assert row["whole"] == integer


def test_product_key_is_int_and_drops_leading_zeros(spark):
    got = spark.createDataFrame([("0042",), ("99999999999",), ("SKU-17",)], "p string").select(key_int("p")).collect()
    assert [r[0] for r in got] == [42, None, None]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2022-06-01", datetime.date(2022, 6, 1)),
        ("2024-02-29", datetime.date(2024, 2, 29)),
        ("2023-02-29", None),
        ("2023-02-30", None),
        ("0000-00-00", None),
        ("2022-6-01", None),
        (" 2022-06-01", None),
        ("2022-06-01T00:00:00", None),
        ("20220601", None),
        ("2022/06/01", None),
        ("TBD", None),
        ("", None),
        (None, None),
    ],
)
def test_strict_date(spark, text, expected):
    got = spark.createDataFrame([(text,)], "d string").select(strict_date("d")).first()[0]
    assert got == expected


def test_readers_do_not_fail_under_ansi(spark):
    spark.conf.set("spark.sql.ansi.enabled", "true")
    df = spark.createDataFrame([(c[0],) for c in CASES], "s string")
    assert df.select(money("s"), num("s"), whole("s"), customer_key("s"), strict_date("s")).count() == len(CASES)
    assert df.agg(F.sum(money("s"))).first()[0] is not None
