"""Deliveries: CSV text survives exactly, JSON arrays give one row per record, weather requests."""

import json
import os

import pytest
from pyspark.sql import functions as F

from retail_insights.sources.files import read_json_records, read_sales_csv
from retail_insights.sources.weather_service import fetch_weather, request_with_retries


def test_csv_keeps_text_exactly(spark, scratch):
    path = os.path.join(scratch, "sales.csv")
    with open(path, "w", newline="") as out:
        out.write("order_id,customer_id,product_id,quantity,price,order_date\n")
        out.write('1, 12,0042,2.0,"12,99",2021-03-04\n')
        out.write('2,,SKU-17,"",$12.50,TBD\n')
        out.write('3,"a ""quoted"" id",7, 4 ,1e2,\n')
    got = [tuple(r) for r in read_sales_csv(spark, path).collect()]
    assert got == [
        ("1", " 12", "0042", "2.0", "12,99", "2021-03-04"),
        ("2", None, "SKU-17", "", "$12.50", "TBD"),
        ("3", 'a "quoted" id', "7", " 4 ", "1e2", None),
    ]


def test_csv_fields_may_span_lines(spark, scratch):
    path = os.path.join(scratch, "sales.csv")
    with open(path, "w", newline="") as out:
        out.write("order_id,customer_id,product_id,quantity,price,order_date\n")
        out.write('1,2,"two\nlines",1,"a\r\n,b",2021-03-04\n2,3,4,5,6,\n')
    assert sorted(tuple(r) for r in read_sales_csv(spark, path).collect()) == [
        ("1", "2", "two\nlines", "1", "a\r\n,b", "2021-03-04"),
        ("2", "3", "4", "5", "6", None),
    ]


def test_csv_with_another_layout_fails_instead_of_shifting(spark, scratch):
    path = os.path.join(scratch, "v2.csv")
    with open(path, "w") as out:
        out.write("order_id,customer_id,product_id,price,quantity,order_date\n1,2,3,4.5,1,2024-04-01\n")
    with pytest.raises(Exception):
        read_sales_csv(spark, path).collect()


def test_json_arrays_give_one_row_per_record(spark, scratch):
    path = os.path.join(scratch, "users.json")
    records = [
        {"id": 1, "name": "Zoë", "address": {"geo": {"lat": "-3.1250", "lng": "12"}}, "fetched_at": "2024-05-31T01:03:28.123456", "extra": 1},
        {"id": 2, "email": "X@EXAMPLE.INVALID", "company": {"name": "A, B"}, "fetched_at": "2024-05-31T02:00:00"},
    ]
    with open(path, "w") as out:
        json.dump(records, out, indent=2)
    rows = {r["id"]: r for r in read_json_records(spark, path).collect()}
    assert rows[1]["address"]["geo"]["lat"] == "-3.1250" and rows[1]["email"] is None
    assert rows[1]["fetched_at"].microsecond == 123456
    assert rows[2]["company"]["name"] == "A, B" and rows[2]["address"] is None


class FlakyService:
    """A made-up weather service: one place answers after a failure, one never answers."""

    def __init__(self):
        self.calls = {}

    def __call__(self, url, timeout):
        place = url.split("?", 1)[1]
        self.calls[place] = self.calls.get(place, 0) + 1
        if "lat=9.0000" in url:
            raise TimeoutError(f"timed out: {url}")
        if "lat=1.5000" in url and self.calls[place] == 1:
            raise ConnectionError("reset")
        return json.dumps({"coord": {"lat": 1.5, "lon": 2.5}, "weather": [{"id": 1, "main": "Rain"}], "main": {"temp": 280.5}})


def test_fetch_retries_and_reports_failures_without_the_key(spark):
    locations = spark.createDataFrame([("1.5", "2.5"), ("9", "9")], "lat string, lon string").select(
        F.col("lat").cast("decimal(9,4)").alias("lat"), F.col("lon").cast("decimal(9,4)").alias("lon")
    )
    secret = "made-up-key-123"
    got = {float(r["lat"]): r for r in fetch_weather(locations, "https://weather.invalid/", secret, fetch=FlakyService(), retries=2, backoff=0.0).collect()}
    assert got[1.5]["ok"] and got[1.5]["weather"][0]["main"] == "Rain"
    assert json.loads(got[1.5]["main"]) == {"temp": 280.5}
    assert not got[9.0]["ok"] and got[9.0]["weather"] is None
    assert all(secret not in str(r) for r in got.values())


def test_failed_requests_wait_together(monkeypatch):
    waits, asked = [], []
    monkeypatch.setattr("retail_insights.sources.weather_service.time.sleep", waits.append)

    def unknown_or_slow(url, timeout):
        """A made-up service: odd places are unknown, place 0 answers at the third try."""
        asked.append(url)
        if int(url) % 2 or (url == "0" and asked.count("0") < 3):
            raise TimeoutError("timed out")
        return f"reply {url}"

    bodies = request_with_retries(unknown_or_slow, [str(n) for n in range(100)], 1.0, retries=2, backoff=0.5)
    assert bodies == [None if n % 2 else f"reply {n}" for n in range(100)]
    assert waits == [0.5, 1.0] and asked.count("1") == 3 and asked.count("2") == 1


class ListingService:
    """A made-up user-profile service with two pages, one answering only on the second try."""

    def __init__(self):
        self.calls = 0

    def __call__(self, url, timeout):
        self.calls += 1
        if url.endswith("page=1"):
            return json.dumps([{"id": 1, "name": "Ana", "fetched_at": "2024-05-31T01:00:00"}, {"id": 2}])
        if url.endswith("page=2"):
            if self.calls % 2 == 1:
                raise ConnectionError("reset")
            return json.dumps({"id": 3, "address": {"city": "X", "geo": {"lat": "1.5", "lng": "2"}}})
        raise LookupError("404")


def test_json_records_from_service_pages(spark):
    from retail_insights.sources.http_json import fetch_json_records

    urls = spark.createDataFrame([("https://users.invalid/list?page=1",), ("https://users.invalid/list?page=2",)], "url string")
    rows = {r["id"]: r for r in fetch_json_records(urls, fetch=ListingService(), backoff=0.0).collect()}
    assert sorted(rows) == [1, 2, 3]
    assert rows[1]["name"] == "Ana" and rows[3]["address"]["geo"]["lat"] == "1.5"


def test_json_records_fail_loudly_when_a_page_never_answers(spark):
    from retail_insights.sources.http_json import fetch_json_records

    urls = spark.createDataFrame([("https://users.invalid/list?page=9",)], "url string")
    with pytest.raises(Exception):
        fetch_json_records(urls, fetch=ListingService(), retries=1, backoff=0.0).collect()


def test_large_sales_files_without_breaks_in_fields_are_split(spark, scratch):
    path = os.path.join(scratch, "large.csv")
    with open(path, "w") as out:
        out.write("order_id,customer_id,product_id,quantity,price,order_date\n")
        out.writelines(f'{i},"1, 2",,"",{i}.50,2024-01-01\n' for i in range(20_000))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        whole, split = (read_sales_csv(spark, path, breaks_in_fields=b) for b in (True, False))
        assert whole.rdd.getNumPartitions() == 1 < split.rdd.getNumPartitions()
        assert split.count() == 20_000 and whole.exceptAll(split).isEmpty()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
