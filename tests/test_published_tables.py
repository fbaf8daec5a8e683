"""Releases of several tables, profile versions, curated sales and recommendations. All rows are made up."""

import datetime
import itertools
import os
import random
import uuid

import pytest
from pyspark.sql import functions as F

from retail_insights.plans import customer_reports, master_tables, recommendations
from retail_insights.plans.curated_sales import curate_sales
from retail_insights.plans.user_history import merge_user_history
from retail_insights.sources import catalog

from .fixtures import SALES_SCHEMA, USER_SCHEMA, USERS, frames

MASTER_TABLES = ["salesmaster", "usermaster", "weathermaster", "usersales"]


@pytest.fixture()
def db(spark, scratch):
    name = f"p_{uuid.uuid4().hex[:8]}"
    catalog.ensure_database(spark, name, scratch)
    return name


def stored(spark, db):
    return {t: (spark.table(f"{db}.{t}").inputFiles(), spark.table(f"{db}.{t}").count()) for t in MASTER_TABLES}


def test_a_failed_release_changes_no_table(spark, db, monkeypatch):
    users, sales, weather = frames(spark)
    rows = lambda: {r["table_name"]: r["rows"] for r in master_tables.republish_master_tables(sales, users, weather, db).collect()}
    assert rows() == {"salesmaster": 7, "usermaster": 5, "weathermaster": 4, "usersales": 7}
    before = stored(spark, db)
    # The fourth table fails while it is written, after the three others are complete
    failing = "SELECT raise_error('broken') AS id FROM %s"
    monkeypatch.setattr(master_tables, "USERSALES_SQL_TEMPLATE", failing)
    with pytest.raises(Exception, match="broken"):
        master_tables.republish_master_tables(sales.limit(1), users.limit(1), weather.limit(1), db)
    assert stored(spark, db) == before
    # A session that knows no table finds those of the release, not the newer ones that were never published
    for table in MASTER_TABLES:
        spark.sql(f"DROP TABLE {db}.{table}")
    catalog.restore_release(spark, db)
    assert stored(spark, db) == before
    monkeypatch.undo()
    assert rows() == {"salesmaster": 7, "usermaster": 5, "weathermaster": 4, "usersales": 7}


def test_a_release_is_switched_by_its_list_alone(spark, db, monkeypatch):
    first, second = spark.range(3), spark.range(5)
    publish = lambda df: catalog.publish_release(spark, db, {"a": lambda done: df, "b": lambda done: done["a"].where("id > 0")})
    publish(first)
    # The session is lost right after the list of the second release is stored
    monkeypatch.setattr(catalog, "restore_release", lambda *a: None)
    publish(second)
    monkeypatch.undo()
    assert [df.count() for df in catalog.released_tables(spark, db).values()] == [5, 4]
    catalog.restore_release(spark, db)
    assert [spark.table(f"{db}.{t}").count() for t in "ab"] == [5, 4]
    # A table replaced on its own later stays
    catalog.save_table(first, catalog.table_name(db, "a"))
    catalog.restore_release(spark, db)
    assert spark.table(f"{db}.a").count() == 3


def test_template_reads_text_like_the_report(spark):
    users, _, weather = frames(spark)
    odd = ["5d", "5f", "12\n", "1e2", " 7 ", "1.5", "1x5", ".5", "5.", "", None, "+3", "99999999999999999999"]
    rows = [(v, "1", v, v, v, "2024-01-01", "f", None) for v in odd]
    sales = spark.createDataFrame(rows, SALES_SCHEMA)
    view = master_tables.user_sales_view(master_tables.current_users(users), sales, master_tables.latest_replies(weather))
    got = master_tables.sql_transform(view, "odd_text", master_tables.USERSALES_SQL_TEMPLATE).where("id = 1")
    want = customer_reports.flat_customer_sales(users, sales).where("id = 1")
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
    assert sorted(r["price"] for r in got.where("price IS NOT NULL").collect()) == [0.5, 1.5, 3.0, 5.0, 7.0, 100.0, 1e20]


def test_profile_versions_do_not_depend_on_how_records_come(spark, db):
    day = lambda n: datetime.datetime(2024, 1, n)
    base = USERS[0]
    user = lambda i, phone, n, address=base[6]: (i, base[1], base[2], base[3], phone, base[5], address, base[7], day(n))
    a, b, c, d, e = user(1, "A", 1), user(1, "B", 4), user(1, "A", 3), user(1, "A", 7), user(1, None, 9)
    nulls = (None, None, None, None, (None, None))
    records = [a, b, c, d, e, a, user(2, "x", 2), user(2, "x", 3, None), user(2, "x", 4, nulls), user(2, "x", 5, nulls)]
    want = [
        (1, 1, "A", day(1), day(4)), (1, 2, "B", day(4), day(7)), (1, 3, "A", day(7), day(9)), (1, 4, None, day(9), None),
        (2, 1, "x", day(2), day(3)), (2, 2, "x", day(3), day(4)), (2, 3, "x", day(4), None),
    ]
    for number, cut in enumerate([[records], [records[:5:2], records[1::2], records], [[d], [b], [a, e], [c], records[5:]]]):
        name = f"{db}_{number}"
        catalog.ensure_database(spark, name, os.path.join(catalog.table_path(spark, f"{db}.x"), str(number)))
        for part in cut:
            history = merge_user_history(spark.createDataFrame(part, USER_SCHEMA), name, parts=2)
        got = sorted(tuple(r) for r in history.select("id", "version", "phone", "valid_from", "valid_to").collect())
        assert got == want


def test_curated_counts_agree_and_a_rerun_replaces(spark, db):
    at = lambda n: datetime.datetime(2024, 1, n)
    good = ("1", "2", " 3", "4", "5.5", "2024-01-01")
    rows = [(*good, "b", at(2)), (*good, "a", at(2)), (*good, "c", at(3)), ("x", *good[1:], "a", at(1)),
            (*good[:4], "12345678901234567.5", "bad", "a", at(1)), (*good[:5], "2024-02-30", "a", at(1))]
    sales = spark.createDataFrame(rows, SALES_SCHEMA)
    ext = spark.createDataFrame([(*good, "web", None, "0", "d", at(1))],
                                "order_id string, customer_id string, product_id string, quantity string, price string, order_date string, "
                                "channel string, store_code string, discount string, file_name string, loaded_at timestamp_ntz")
    for _ in range(2):
        found = curate_sales(sales, ext, db)
        counts = {r["measure"]: r["rows"] for r in found["curation_counts"].collect()}
        assert counts.pop("delivered") == sum(counts.values()) == 7
        assert {m: n for m, n in counts.items() if n} == {
            "dropped copies": 2, "curated": 2, "rejected: order_id": 1, "rejected: price": 1, "rejected: order_date": 1
        }
        assert sorted((r["file_name"], r["product_id"], r["channel"]) for r in spark.table(f"{db}.curated_sales").collect()) == [("a", 3, None), ("d", 3, "web")]
        assert spark.table(f"{db}.rejected_sales").count() == 3


def test_recommendations_beat_popularity(spark):
    rng = random.Random(5)
    # Four groups of customers with a taste of their own, and one product that everybody buys
    taste = {c: c % 4 for c in range(1, 241)}
    baskets = {c: rng.sample(range(100 * t, 100 * t + 15), 8) for c, t in taste.items()}
    held_out = {c: basket.pop() for c, basket in baskets.items()}
    rows = [(str(c), str(p)) for c, basket in baskets.items() for p in [*basket, 999]] + [("x", "1"), (None, "2"), ("1", None)]
    sales = spark.createDataFrame(rows, "customer_id string, product_id string")
    found = {}
    for r in recommendations.recommend_products(sales, most=5, factors=8).collect():
        found.setdefault(r["customer_id"], []).append(r["product_id"])
    assert set(found) == set(taste) and all(len(p) == 5 for p in found.values())
    assert not any(p in [*baskets[c], 999] for c, products in found.items() for p in products)
    popular = [int(p) for p, _ in sorted(itertools.groupby(sorted(p for _, p in rows if p)), key=lambda g: 0)]
    counts = {p: sum(q == str(p) for _, q in rows) for p in popular}
    by_count = sorted(counts, key=lambda p: -counts[p])
    plain = {c: [p for p in by_count if p not in baskets[c]][:5] for c in taste}
    hits = lambda lists: sum(held_out[c] in lists[c] for c in taste) / len(taste)
    assert hits(found) > 0.4 > 2 * hits(plain)
    assert recommendations.recommend_products(sales.limit(0)).count() == 0
