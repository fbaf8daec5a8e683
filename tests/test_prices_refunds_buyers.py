"""Suspect prices, refunds and repeat buyers on made-up lines."""

import datetime
import random

from pyspark.sql import Observation
from pyspark.sql import functions as F

from retail_insights.plans.refunds import match_refunds
from retail_insights.plans.repeat_buyers import predict_repeat_buyers
from retail_insights.plans.suspect_prices import monthly_sales_without_suspects, suspect_prices

from .conftest import sales_frame

LOADED = datetime.datetime(2024, 1, 1)


def lines(spark, rows):
    """Lines from (order, customer, product, price, date)."""
    return sales_frame(spark, [(o, c, p, "1", price, day, "incoming/a.csv", LOADED) for o, c, p, price, day in rows])


def test_suspect_prices_compare_with_the_lower_median(spark):
    prices = ["2", "2.0", " 3", "4", "200", "200.01", "-2e3", "-1", "free", None]
    rows = [(str(i), "1", "p", price, "2023-05-01") for i, price in enumerate(prices)]
    rows += [("x", "1", None, "1e9", "2023-05-01"), ("y", "1", "only refunds", "-5", None), ("z", "1", "once", "7", "2023-06-01")]
    # Amounts above 0 are 2, 2, 3, 4, 200 and 200.01, so the usual price is 3
    got = suspect_prices(lines(spark, rows), factor=66).collect()
    assert sorted((r["price"], r["usual_price"]) for r in got) == [("-2e3", 3.0), ("200", 3.0), ("200.01", 3.0)]
    assert [r["price"] for r in suspect_prices(lines(spark, rows)).collect()] == ["-2e3"]


def test_suspect_prices_keep_repeated_lines(spark):
    rows = [("1", "1", "p", "1", "2023-05-01")] * 5 + [("2", "1", "p", "1000", "2023-05-02")] * 2
    assert suspect_prices(lines(spark, rows)).count() == 2
    got = [tuple(r) for r in monthly_sales_without_suspects(lines(spark, rows)).collect()]
    assert got == [("2023-05", 2005.0, 5.0, 2)]


def test_refunds_take_the_latest_purchase_up_to_their_day(spark):
    rows = [
        ("1", "7", "p", "10", "2023-01-01"),
        ("2", " 07", "p", "10", "2023-01-05"),
        ("3", "7", "p", "10", "2023-01-09"),
        ("4", "7", "p", "-10", "2023-01-08"),
        ("4", "7", "p", "-10", "2023-01-08"),  # delivered twice
        ("5", "7", "p", "-2.5", "2023-01-09"),
        ("6", "7", "q", "-1", "2023-01-09"),
        ("7", "8", "p", "-1", "2023-01-09"),
        ("8", None, "p", "-1", "2023-01-09"),
        ("9", "7", "p", "-1", "soon"),
        ("10", "7", "p", "0", "2023-01-07"),
    ]
    got = {r["order_id"]: (r["refund_amount"], str(r["purchase_date"]), r["days_after"]) for r in match_refunds(lines(spark, rows)).collect()}
    assert got == {"4": (10.0, "2023-01-05", 3), "5": (2.5, "2023-01-09", 0), "6": (1.0, "None", None), "7": (1.0, "None", None)}
    assert match_refunds(lines(spark, rows)).count() == 4


def test_repeat_buyers_are_told_from_others_without_looking_ahead(spark):
    draw, start = random.Random(5), datetime.date(2023, 1, 1)
    rows = []
    for customer in range(120):
        often = customer % 2 == 0
        for day in range(0, 360):
            if draw.random() < (0.1 if often else 0.004) or day == customer:
                rows.append((str(day), str(customer), "p", "1", str(start + datetime.timedelta(days=day))))
    as_of = start + datetime.timedelta(days=300)
    known = [r for r in rows if r[4] <= str(as_of)]
    got = {r[0]: r[1] for r in predict_repeat_buyers(lines(spark, rows), as_of=as_of).collect()}
    assert got.keys() == set(range(120))
    assert min(got[c] for c in range(0, 120, 2)) > 0.7
    assert sum(got[c] for c in range(1, 120, 2)) / 60 < 0.5
    alone = {r[0]: r[1] for r in predict_repeat_buyers(lines(spark, known), as_of=as_of).collect()}
    assert all(abs(alone[c] - p) < 1e-6 for c, p in got.items())


def test_repeat_buyers_without_history(spark):
    assert predict_repeat_buyers(lines(spark, [])).collect() == []
    rows = [("1", "5", "p", "1", "2023-01-01"), ("2", "6", "p", "1", "2023-03-02")]
    assert [tuple(r) for r in predict_repeat_buyers(lines(spark, rows)).collect()] == [(5, 0.5)]
    # Nobody ever came back
    rows = [(str(m), str(m), "p", "1", f"2023-{m:02d}-01") for m in range(1, 13)]
    assert all(r[1] < 0.01 for r in predict_repeat_buyers(lines(spark, rows)).collect())


def test_repeat_buyers_after_an_observation_in_the_session(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("rows")).collect()
    assert seen.get == {"rows": 3}
    rows = [(str(m), str(c), "p", "1", f"2024-{m:02d}-01") for c in (1, 2) for m in range(1, 10 if c == 1 else 3)]
    got = {r[0]: r[1] for r in predict_repeat_buyers(lines(spark, rows)).collect()}
    assert got[1] > got[2]
