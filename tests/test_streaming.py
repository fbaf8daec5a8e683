"""Streaming jobs over small made-up files: exactly once across restarts, first copies, closed days."""

import calendar
import datetime
import os
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from retail_insights.sources.batch_tables import add_to_totals, logged
from retail_insights.sources.catalog import ensure_database, save_table
from retail_insights.streaming import sales_stream as ss

from .conftest import sales_frame

HEADER = "order_id,customer_id,product_id,quantity,price,order_date"


def deliver(landing, name, lines, loaded):
    """Write one sales file whose modification time is its load time (UTC)."""
    path = os.path.join(landing, "incoming", name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as out:
        out.write("\n".join([HEADER, *lines]) + "\n")
    stamp = calendar.timegm(loaded.timetuple())
    os.utime(path, (stamp, stamp))


D1 = datetime.datetime(2024, 1, 2, 3, 0, 0)
D2 = datetime.datetime(2024, 1, 3, 3, 0, 0)
D9 = datetime.datetime(2024, 1, 10, 3, 0, 0)
D20 = datetime.datetime(2024, 1, 21, 3, 0, 0)


@pytest.fixture()
def db(spark, scratch):
    name = f"stream_{uuid.uuid4().hex[:8]}"
    ensure_database(spark, name, os.path.join(scratch, "db"))
    return name


@pytest.fixture()
def folders(scratch):
    return os.path.join(scratch, "landing"), os.path.join(scratch, "ckpt")


def test_ingest_reads_each_file_once_across_restarts(spark, db, folders):
    landing, ckpt = folders
    table = f"{db}.salesmaster"
    deliver(landing, "sales_a.csv", ["1,1,1,1,1.00,2024-01-01", "1,1,1,1,1.00,2024-01-01"], D1)
    deliver(landing, "sales_b.csv", ["2, 2,2,,,TBD"], D2)
    ss.ingest_sales_files(spark, landing, table, ckpt, max_files_per_trigger=1)
    deliver(landing, "sales_a_resend.csv", ["1,1,1,1,1.00,2024-01-01"], D9)
    ss.ingest_sales_files(spark, landing, table, ckpt)
    ss.ingest_sales_files(spark, landing, table, ckpt)
    got = sorted((r["file_name"], r["customer_id"], r["loaded_at"]) for r in spark.table(table).collect())
    assert got == [
        ("incoming/sales_a.csv", "1", D1),
        ("incoming/sales_a.csv", "1", D1),
        ("incoming/sales_a_resend.csv", "1", D9),
        ("incoming/sales_b.csv", " 2", D2),
    ]


def test_batches_follow_the_amount_of_data_not_the_number_of_files(spark, db, folders, monkeypatch):
    landing, ckpt = folders
    for i in range(1001):
        deliver(landing, f"sales_{i}.csv", [f"{i},1,1,1,1.00,2024-01-01"], D1)
    query = ss.ingest_sales_files(spark, landing, f"{db}.small_files", f"{ckpt}/small")
    assert query.lastProgress["batchId"] == 0
    assert spark.table(f"{db}.small_files").select("order_id").distinct().count() == 1001
    for i in range(3):
        deliver(f"{landing}/large", f"sales_{i}.csv", [f"{i},1,1,1,1.00,2024-01-01"] * 100, D1)
    monkeypatch.setattr(ss, "BATCH_BYTES", 3000)
    query = ss.ingest_sales_files(spark, f"{landing}/large", f"{db}.large_files", f"{ckpt}/large")
    assert query.lastProgress["batchId"] == 2
    assert spark.table(f"{db}.large_files").count() == 300


def test_tasks_of_a_batch_do_not_grow_with_its_files(spark, db, folders):
    landing, ckpt = folders
    most = 2 * spark.sparkContext.defaultParallelism
    for i in range(most + 5):
        deliver(landing, f"s{i}.csv", [f"{i},1,1,1,1,2024-01-01"], D1)
    before = spark.conf.get("spark.sql.files.openCostInBytes")
    # As costly to open as a whole task, so that every file would be a task of its own
    spark.conf.set("spark.sql.files.openCostInBytes", 1 << 30)
    try:
        ss.ingest_sales_files(spark, landing, f"{db}.sales", ckpt)
    finally:
        spark.conf.set("spark.sql.files.openCostInBytes", before)
    stored = spark.table(f"{db}.sales")
    assert stored.select("order_id").distinct().count() == stored.count() == most + 5
    assert len(stored.inputFiles()) <= most


def test_dedup_keeps_the_earliest_copy_within_and_across_batches(spark, db, folders):
    landing, ckpt = folders
    table = f"{db}.salesmaster"
    line_x, line_y = "7,1,1,1,1.00,2024-01-01", "8,1,1,1,,2024-01-01"
    deliver(landing, "sales_late_copy.csv", [line_x], D9)
    deliver(landing, "sales_first.csv", [line_x, line_x, line_y], D1)
    # Both files arrive in one micro-batch: the earlier load wins.
    ss.dedup_sales_files(spark, landing, table, ckpt, max_files_per_trigger=10)
    deliver(landing, "sales_resend.csv", [line_x, line_y], D20)
    ss.dedup_sales_files(spark, landing, table, ckpt)
    got = sorted((r["order_id"], r["file_name"], r["loaded_at"]) for r in logged(spark, table).collect())
    assert got == [("7", "incoming/sales_first.csv", D1), ("8", "incoming/sales_first.csv", D1)]


def test_delivered_lines_are_remembered_in_tables_not_in_streaming_state(spark, db, folders):
    landing, ckpt = folders
    deliver(landing, "s1.csv", ["1,1,1,1,1.00,2024-01-01", "2,1,1,1,1.00,2024-02-01"], D1)
    dedup = ss.dedup_sales_files(spark, landing, f"{db}.salesmaster", f"{ckpt}/dedup")
    restate = ss.restate_daily_sales_stream(spark, landing, ss.RestatedTables(db), f"{ckpt}/restate")
    assert [q.lastProgress["stateOperators"] for q in (dedup, restate)] == [[], []]


def test_new_lines_of_a_batch_that_runs_again(spark, db):
    table = f"{db}.lines"
    line = lambda number, day: (number, None, "1", "", "1", day, "incoming/a.csv", D1)
    ss.log_new_lines(sales_frame(spark, [line("1", "2024-01-01"), line("2", None)]), table, 0)
    for _ in range(2):
        ss.log_new_lines(sales_frame(spark, [line("1", "2024-01-01"), line("2", None), line("3", "x"), line("3", "x")]), table, 1)
    assert sorted(r["order_id"] for r in ss.new_lines(spark, table).collect()) == ["1", "2", "3"]


def test_customer_totals_do_not_double_count_after_restart(spark, db, folders):
    landing, ckpt = folders
    table = f"{db}.totals"
    deliver(landing, "s1.csv", ["1,1,1,1,1.25,2024-01-01", "2, 2,1,1,N/A,2024-01-01", "3,x,1,1,5,2024-01-01"], D1)
    ss.customer_totals_stream(spark, landing, table, ckpt)
    deliver(landing, "s2.csv", ["4,1,1,1,2.005,2024-01-02"], D2)
    ss.customer_totals_stream(spark, landing, table, ckpt)
    ss.customer_totals_stream(spark, landing, table, ckpt)
    got = {r["customer_id"]: (r["lines"], r["sales_amount"], r["last_loaded_at"]) for r in ss.customer_totals(spark, table).collect()}
    assert got == {1: (2, 3.26, D2), 2: (1, None, D1)}


def test_a_batch_that_runs_again_counts_once(spark, db):
    table = f"{db}.totals"
    batch = lambda *rows: spark.createDataFrame(rows, "id long, n long, amount decimal(24,6), seen int")
    add = lambda df, number: add_to_totals(df, table, ["id"], F.pmod("id", F.lit(2)), number, ["n", "amount"], ["seen"])
    add(batch((1, 2, Decimal(5), 9), (2, 1, None, 3)), 0)
    untouched = spark.table(table).where("part = 0").inputFiles()
    for _ in range(3):
        add(batch((1, 1, Decimal(1), 4), (3, 1, Decimal(2), 4)), 1)
    add(batch().limit(0), 2)
    got = sorted((r["id"], r["n"], r["amount"], r["seen"]) for r in spark.table(table).collect())
    assert got == [(1, 3, 6, 9), (2, 1, None, 3), (3, 1, 2, 4)]
    assert spark.table(table).where("part = 0").inputFiles() == untouched


def test_a_partition_of_totals_stays_one_file(spark, db):
    table = f"{db}.totals"
    ones = spark.range(200, numPartitions=8).select("id", F.lit(1).cast("long").alias("n"))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    # Adaptive execution would join such small tasks
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for number in range(2):
            add_to_totals(ones, table, ["id"], F.pmod("id", F.lit(2)), number, ["n"])
            assert len(spark.table(table).inputFiles()) == 2
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert spark.table(table).where("n = 2").count() == 200


def restate(spark, scratch, files, waves):
    """Daily sales and corrections after delivering the files in the given groups, one batch per file."""
    name = f"restate_{uuid.uuid4().hex[:8]}"
    ensure_database(spark, name, os.path.join(scratch, name))
    landing, ckpt = os.path.join(scratch, name, "landing"), os.path.join(scratch, name, "ckpt")
    tables = ss.RestatedTables(name)
    for step, wave in enumerate(waves):
        for place, i in enumerate(wave):
            deliver(landing, f"s{i}.csv", files[i], D1 + datetime.timedelta(hours=step, minutes=place))
        ss.restate_daily_sales_stream(spark, landing, tables, ckpt, max_files_per_trigger=1)
    days = {str(r["order_day"]): (r["lines"], r["sales_amount"]) for r in ss.restated_daily_sales(spark, tables).collect()}
    return days, sorted(tuple(r) for r in logged(spark, tables.corrections).collect())


def test_restated_days_do_not_depend_on_the_order_of_files(spark, scratch):
    files = [
        ["1,1,1,1,1.00,2024-01-01", "1,1,1,1,1.00,2024-01-01", "2,1,1,1,x,2024-02-01", "3,1,1,1,9,2024-02-30"],
        ["4,1,1,1,0.005,2024-01-01", "5,1,1,1,2.00,2024-01-02"],
        ["1,1,1,1,1.00,2024-01-01", "5,1,1,1,2.00,2024-01-02", "6,,,,3.00,2024-01-02", "6,,,,3.00,2024-01-02"],
    ]
    want = {"2024-01-01": (2, 1.01), "2024-01-02": (2, 5.0), "2024-02-01": (1, None)}
    day = datetime.date(2024, 1, 1)
    first = restate(spark, scratch, files, [[0], [1, 2]])
    assert first == (want, [(day, 1, 2, 1.0, 1.01), (day.replace(day=2), 1, 2, 2.0, 5.0)])
    assert restate(spark, scratch, files, [[2, 1], [], [0]])[0] == want


def test_daily_sales_close_days_and_side_output_late_lines(spark, db, folders):
    landing, ckpt = folders
    tables = ss.DailyTables(db)
    deliver(landing, "s1.csv", ["1,1,1,1,1.00,2024-01-01", "2,1,1,1,2.00,2024-01-02", "3,1,1,1,x,bad"], D2)
    ss.daily_sales_stream(spark, landing, tables, ckpt, max_delay_days=7)
    # Loaded 2024-01-10 03:00: past the limit of 2024-01-02 (2024-01-10 00:00), within that of 2024-01-05.
    deliver(landing, "s2.csv", ["4,1,1,1,4.00,2024-01-02", "5,1,1,1,8.00,2024-01-05"], D9)
    ss.daily_sales_stream(spark, landing, tables, ckpt, max_delay_days=7)
    closed = {r["order_day"]: (r["lines"], r["sales_amount"]) for r in ss.daily_sales(spark, tables).collect()}
    # The latest load time (01-10 03:00) has passed the limits of 01-01 and 01-02 but not 01-05.
    assert closed == {datetime.date(2024, 1, 1): (1, 1.0), datetime.date(2024, 1, 2): (1, 2.0)}
    late = [(r["order_id"], r["delay_days"]) for r in ss.late_lines(spark, tables).collect()]
    assert late == [("4", 8)]
    ss.finish_daily_sales(spark, tables)
    ss.finish_daily_sales(spark, tables)
    closed = {r["order_day"]: (r["lines"], r["sales_amount"]) for r in ss.daily_sales(spark, tables).collect()}
    assert closed[datetime.date(2024, 1, 5)] == (1, 8.0) and len(closed) == 3


def test_file_names_come_back_as_written(spark, db, folders):
    landing, ckpt = folders
    names = ["day 1+2.csv", "100%25.csv", "für.csv"]
    for name in names:
        deliver(landing, name, ["1,1,1,1,1.00,2024-01-01"], D1)
    ss.ingest_sales_files(spark, landing, f"{db}.salesmaster", ckpt)
    got = {r["file_name"] for r in spark.table(f"{db}.salesmaster").collect()}
    assert got == {f"incoming/{name}" for name in names}


def test_enrichment_reads_users_and_weather_stored_between_batches(spark, db, folders):
    landing, ckpt = folders
    users, weather, out = (f"{db}.{t}" for t in ("usermaster", "weathermaster", "usersales"))

    def store(people, sky):
        rows = [(i, name, ("", None, city, "", ("1.5", "2.50")), D1) for i, name, city in people]
        schema = "id long, name string, address struct<street:string,suite:string,city:string,zipcode:string,geo:struct<lat:string,lng:string>>, fetched_at timestamp_ntz"
        save_table(spark.createDataFrame(rows, schema), users)
        replies = spark.createDataFrame([("1.5", "2.5", [(1, sky)])], "lat string, lon string, weather array<struct<id:long,main:string>>")
        save_table(replies.withColumns({c: F.col(c).cast("decimal(9,4)") for c in ("lat", "lon")}), weather)

    store([(1, "Ana", "X")], "Rain")
    deliver(landing, "s1.csv", ["1,1,5,2,1.25,2024-01-01", "2,2,5,1,1.00,2024-01-01", "3,,5,1,1.00,2024-01-01"], D1)
    ss.enrich_sales_stream(spark, landing, users, weather, out, ckpt)
    store([(1, "Ana", "Y"), (2, "Bo", "Z")], "Clear")
    deliver(landing, "s2.csv", ["4,1,5,1,3.00,2024-01-02", "5, 2,5,1,x,2024-01-02"], D2)
    ss.enrich_sales_stream(spark, landing, users, weather, out, ckpt)
    got = sorted((r["order_id"], r["id"], r["city"], r["Weather"], r["price"]) for r in logged(spark, out).collect())
    assert got == [("1", 1, "X", "Rain", 1.25), ("4", 1, "Y", "Clear", 3.0), ("5", 2, "Z", "Clear", None)]
