"""The batch job: configuration, SQL template, quarantine tables and a whole small run."""

import json
import os
import uuid

from pyspark.sql import functions as F

from retail_insights.plans import master_tables as mt

from .fixtures import SALES, USERS, WEATHER, frames


def test_template_replaces_only_unquoted_placeholder():
    sql = "SELECT * FROM %s WHERE note LIKE '%sale%' AND x = 'it''s %s'"
    assert mt.render_sql(sql, "v") == "SELECT * FROM v WHERE note LIKE '%sale%' AND x = 'it''s %s'"


def test_config_accepts_raw_line_breaks():
    text = '{"dbName": "db1",\n "tableNameTarget": "view1",\n "sql": "select id,\n name from %s",\n "schema": "id int"}'
    config = mt.JobConfig.from_json_text(text)
    assert (config.database, config.view_name) == ("db1", "view1")
    assert "name from %s" in config.sql and config.extra == {"schema": "id int"}


def test_sql_transform_runs_the_template_over_a_view(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id int, name string")
    assert mt.sql_transform(df, "people_view", "SELECT count(*) AS n FROM %s WHERE name LIKE '%a%'").first()[0] == 1


def test_quarantine_splits_every_line_once(spark, scratch):
    _, sales, _ = frames(spark)
    db = f"q_{uuid.uuid4().hex[:8]}"
    mt.ensure_database(spark, db, scratch)
    out = mt.quarantine_bad_sales(sales, db)
    assert out.count() == sales.count()
    reasons = {r["order_id"]: r["reason"] for r in out.collect()}
    assert reasons["6"] == "quantity" and reasons["1"] is None
    assert spark.table(f"{db}.clean_sales").count() + spark.table(f"{db}.quarantined_sales").count() == len(SALES)
    assert {r["reason"]: r["count"] for r in mt.reason_counts(spark, db).collect()} == {"quantity": 1}


def _write_inputs(spark, scratch):
    landing = os.path.join(scratch, "incoming")
    os.makedirs(landing)
    with open(os.path.join(landing, "sales_1.csv"), "w") as out:
        out.write("order_id,customer_id,product_id,quantity,price,order_date\n")
        out.writelines(",".join(v if v != "" else '""' for v in r) + "\n" for r in SALES)
    users, _, _ = frames(spark)
    docs = os.path.join(scratch, "users")
    os.makedirs(docs)
    records = [json.loads(j) for j in users.select(F.to_json(F.struct(*users.columns))).toPandas().iloc[:, 0]]
    with open(os.path.join(docs, "page1.json"), "w") as out:
        json.dump(records, out)
    return os.path.join(landing, "*.csv"), os.path.join(docs, "*.json")


class ReplayService:
    """Answers made-up weather replies from the fixture rows (latest per place)."""

    def __call__(self, url, timeout):
        from urllib.parse import parse_qs, urlparse

        q = parse_qs(urlparse(url).query)
        lat, lon = float(q["lat"][0]), float(q["lon"][0])
        best = None
        for row in WEATHER:
            if float(row[0]) == lat and float(row[1]) == lon and (best is None or row[2] > best[2]):
                best = row
        if best is None:
            raise LookupError("unknown place")
        weather = [dict(zip(["id", "main", "description", "icon"], c)) for c in best[4]]
        return json.dumps({"coord": {"lat": best[3][0], "lon": best[3][1]}, "weather": weather, "main": None})


def test_whole_job_builds_tables_and_reports(spark, scratch):
    sales_path, users_path = _write_inputs(spark, scratch)
    db = f"job_{uuid.uuid4().hex[:8]}"
    mt.ensure_database(spark, db, os.path.join(scratch, "warehouse"))
    config = mt.JobConfig(database=db)
    for _ in range(2):  # a rerun replaces the tables
        result = mt.run_user_sales_job(spark, config, sales_path, users_path, "https://weather.invalid/", "k", fetch=ReplayService())
    assert result.usersales.count() == 7
    assert spark.table(f"{db}.salesmaster").count() == len(SALES)
    assert spark.table(f"{db}.usermaster").count() == len(USERS)
    assert spark.table(f"{db}.weathermaster").count() == 4
    sales_by_weather = {r["Weather"]: r["Sales_Price"] for r in result.reports["sales_by_weather"].collect()}
    assert sales_by_weather == {"Rain": 11.98, "Clear": 25.75, "Other": 7.75, "Snow": None}
    assert {r["id"]: r["total_sales_amount"] for r in result.reports["sales_per_customer"].collect()}[1] == 10


class UsersAndWeatherService(ReplayService):
    """Made-up replies: the user listing as one page, and weather as in ReplayService."""

    def __init__(self, users_page):
        self.users_page = users_page

    def __call__(self, url, timeout):
        if url.startswith("https://users.invalid/"):
            return self.users_page
        return super().__call__(url, timeout)


def test_whole_job_reads_users_from_service_pages(spark, scratch):
    sales_path, users_path = _write_inputs(spark, scratch)
    with open(users_path.replace("*.json", "page1.json")) as page:
        service = UsersAndWeatherService(page.read())
    db = f"job_{uuid.uuid4().hex[:8]}"
    mt.ensure_database(spark, db, os.path.join(scratch, "warehouse"))
    result = mt.run_user_sales_job(
        spark, mt.JobConfig(database=db), sales_path, ["https://users.invalid/list?page=1"],
        "https://weather.invalid/", "k", fetch=service,
    )
    assert spark.table(f"{db}.usermaster").count() == len(USERS)
    assert result.usersales.count() == 7


def test_command_line_arguments(tmp_path):
    import pytest as _pytest

    from retail_insights.job import parse_args, read_key

    key_file = tmp_path / "key"
    key_file.write_text("made-up-key\n")  # made up for the test
    args = parse_args(["conf.json", "/in/*.csv", "https://users.invalid/a,https://users.invalid/b", "https://w.invalid/",
                       "--api-key-file", str(key_file)])
    assert read_key(args) == "made-up-key" and args.users.count(",") == 1
    with _pytest.raises(SystemExit):
        parse_args(["conf.json", "/in/*.csv", "/users/*.json", "https://w.invalid/"])
