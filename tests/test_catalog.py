"""Tables: overwrite on rerun, additive schema evolution, and the latest-record merge."""

import datetime
import uuid

import pytest
from pyspark.sql import functions as F

from retail_insights.sources.catalog import (
    SchemaConflict,
    create_table,
    ensure_database,
    evolve_table,
    merge_latest,
    save_table,
    table_name,
)


@pytest.fixture()
def db(spark, scratch):
    name = f"t_{uuid.uuid4().hex[:8]}"
    ensure_database(spark, name, scratch)
    return name


def test_save_table_overwrites_on_rerun(spark, db):
    df = spark.createDataFrame([(1, 2.0), (2, 3.0)], "id int, amount double")
    name = table_name(db, "t")
    save_table(df, name)
    assert save_table(df, name).count() == 2


def test_create_table_keeps_nested_types(spark, db):
    schema = spark.createDataFrame([], "id bigint, a struct<b:array<struct<c:decimal(9,4)>>>, d date").schema
    name = table_name(db, "nested")
    assert create_table(spark, name, schema)
    assert not create_table(spark, name, schema)
    assert spark.table(name).schema == schema


@pytest.fixture()
def base(spark, db):
    name = table_name(db, "evolving")
    save_table(spark.createDataFrame([(1, 1.0)], "id int, amount double"), name)
    return name


def test_new_column_is_added_and_old_rows_read_null(spark, base):
    added = evolve_table(spark, base, spark.createDataFrame([(2, 2.0, "web")], "id int, amount double, channel string"))
    assert added == ["channel"]
    got = {r["id"]: r["channel"] for r in spark.table(base).collect()}
    assert got == {1: None, 2: "web"}


def test_columns_match_by_name_in_any_order_and_case(spark, base):
    before = spark.table(base).schema
    assert evolve_table(spark, base, spark.createDataFrame([(3.0, 3)], "AMOUNT double, Id int")) == []
    assert spark.table(base).schema == before
    assert {r["id"]: r["amount"] for r in spark.table(base).collect()} == {1: 1.0, 3: 3.0}


def test_missing_columns_read_null(spark, base):
    evolve_table(spark, base, spark.createDataFrame([(4,)], "id int"))
    assert {r["id"]: r["amount"] for r in spark.table(base).collect()} == {1: 1.0, 4: None}


def test_type_conflict_is_rejected_before_writing(spark, base):
    with pytest.raises(SchemaConflict):
        evolve_table(spark, base, spark.createDataFrame([("5", 5.0, "x")], "id string, amount double, extra string"))
    assert spark.table(base).count() == 1
    assert "extra" not in spark.table(base).columns


T = datetime.datetime(2024, 1, 1)


def _records(spark, rows):
    return spark.createDataFrame(rows, "id bigint, email string, fetched_at timestamp_ntz")


def test_merge_keeps_latest_and_is_idempotent(spark, db):
    name = table_name(db, "users")
    day = datetime.timedelta(days=1)
    rows = [(1, "a", T), (1, "b", T + day), (2, "c", T), (2, "c", T), (3, "d", T + day)]
    merge_latest(spark, name, _records(spark, rows[:2]), ["id"], "fetched_at")
    merge_latest(spark, name, _records(spark, rows), ["id"], "fetched_at")
    first = sorted(map(tuple, spark.table(name).collect()))
    merge_latest(spark, name, _records(spark, rows), ["id"], "fetched_at")
    assert sorted(map(tuple, spark.table(name).collect())) == first == [(1, "b", T + day), (2, "c", T), (3, "d", T + day)]


def test_merge_order_does_not_matter_and_ties_keep_stored(spark, db):
    day = datetime.timedelta(days=1)
    newer, older = [(1, "new", T + day)], [(1, "old", T)]
    a, b = table_name(db, "a"), table_name(db, "b")
    merge_latest(spark, a, _records(spark, newer), ["id"], "fetched_at")
    merge_latest(spark, a, _records(spark, older), ["id"], "fetched_at")
    merge_latest(spark, b, _records(spark, older), ["id"], "fetched_at")
    merge_latest(spark, b, _records(spark, newer), ["id"], "fetched_at")
    assert spark.table(a).collect() == spark.table(b).collect()
    merge_latest(spark, a, _records(spark, [(1, "same time", T + day)]), ["id"], "fetched_at")
    assert spark.table(a).select("email").first()[0] == "new"
    assert spark.table(a).where(F.col("id") == 1).count() == 1


def test_a_later_session_overwrites_a_table_it_does_not_know(spark, db):
    name = table_name(db, "kept")
    save_table(spark.createDataFrame([(1,), (2,)], "id int"), name)
    # Forget the table as a new session with an in-memory catalog would; its folder stays.
    spark.sql(f"DROP TABLE {name}")
    assert not spark.catalog.tableExists(name)
    assert save_table(spark.createDataFrame([(3,)], "id int"), name).collect()[0][0] == 3
    spark.sql(f"DROP TABLE {name}")
    assert create_table(spark, name, spark.createDataFrame([], "id int").schema)
    assert [r[0] for r in spark.table(name).collect()] == [3]
