"""Text cleaning: fill blanks, replace commas, location keys and timestamp normalisation."""

import pytest
from pyspark.sql import functions as F

from retail_insights.functions.text import fill_blanks, location_key, normalize_timestamp, replace_commas


def test_fill_blanks_relabels_only_null_and_empty(spark):
    df = spark.createDataFrame([(None, "x"), ("", "y"), (" ", None), ("Rain", ""), ("web", "Web")], "a string, b string")
    once = fill_blanks(df, ["a"])
    assert [r["a"] for r in once.collect()] == ["Other", "Other", " ", "Rain", "web"]
    assert [r["b"] for r in once.collect()] == ["x", "y", None, "", "Web"]
    twice = fill_blanks(once, ["a"])
    assert once.collect() == twice.collect()


def test_fill_blanks_refuses_non_text_columns(spark):
    df = spark.createDataFrame([(1.5,)], "amount double")
    with pytest.raises(ValueError):
        fill_blanks(df, ["amount"])


def test_replace_commas(spark):
    df = spark.createDataFrame([("a,b,,c",), (None,), ("plain",)], "t string")
    assert [r[0] for r in replace_commas(df, ["t"]).collect()] == ["a_b__c", None, "plain"]


def test_location_key_is_text(spark):
    df = spark.createDataFrame([("10.5000", "20.25"), ("10.5", "20.25"), (None, "1")], "lat string, lng string")
    got = [r[0] for r in df.select(location_key(F.col("lat"), F.col("lng"))).collect()]
    assert got == ["10.500020.25", "10.520.25", None]


CASES = [
    (None, None),
    ("2021-03-04T05:06:07.890+02:00", "2021-03-04 05:06:07"),
    ("2024-03-19T03:19:20Z", "2024-03-19 03:19:20"),
    ("2023-12-12T00:34:00", "2023-12-12 00:34:00"),
    ("1700000000000", "2023-11-14 22:13:20"),
    ("1700000000", "1970-01-20 16:13:20"),
    ("20210304", "20210304"),
    ("2021-03-04", "2021-03-04"),
    ("2023/03/08", "2023/03/08"),
    ("TBD", "TBD"),
    ("T", "T"),
    (" ", " "),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_normalize_timestamp_rules_in_any_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(c[0],) for c in CASES], "s string")
        got = [r[0] for r in df.select(normalize_timestamp(F.col("s"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [c[1] for c in CASES]


def test_normalize_timestamp_custom_format(spark):
    df = spark.createDataFrame([("1700000000000",)], "s string")
    assert df.select(normalize_timestamp(F.col("s"), "yyyy/MM/dd")).first()[0] == "2023/11/14"


def test_channel_and_discount_readers(spark):
    from retail_insights.plans.channel_reports import channel_label, discount_rate

    df = spark.createDataFrame(
        [("Web", "0.05"), ("phone ", "10%"), (None, ""), ("", "x"), ("store", None)], "channel string, discount string"
    )
    got = [(r[0], r[1]) for r in df.select(channel_label(F.col("channel")), discount_rate(F.col("discount"))).collect()]
    assert [g[0] for g in got] == ["web", "phone", "unknown", "unknown", "store"]
    assert [None if g[1] is None else float(g[1]) for g in got] == [0.05, 0.1, None, None, None]
