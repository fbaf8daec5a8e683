"""Current weather per location, requested from a weather service on the executors.

Each distinct location is requested once per run, from the Python workers of
the partition that holds it, so requests run in parallel across the cluster
and the partition count bounds how many are in flight. Every request has a
timeout and a bounded number of retries with back-off. Failed requests wait
together, behind the other requests of their batch, so that many unknown places
cost no more waiting than one. A location that still fails gives ``ok = false`` and NULL weather instead of ending the job. The
access key goes into the request only: it is never written to a column, and
error text is not kept.

Replies are returned as raw text and parsed by Spark's JSON reader on the JVM
side, so Python does only the I/O. The result is lazy like any DataFrame: store
it (``save_table``) before reusing it, so that later actions do not request
again.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .files import JSON_OPTIONS
from .schemas import WEATHER_REPLY_SCHEMA

Fetch = Callable[[str, float], str]


def http_get(url: str, timeout: float) -> str:
    """GET ``url`` and return the body as text; raises on HTTP or network errors."""
    with urllib.request.urlopen(url, timeout=timeout) as reply:
        return reply.read().decode("utf-8")


def weather_url(base_url: str, lat: object, lon: object, api_key: str) -> str:
    query = urllib.parse.urlencode({"lat": str(lat), "lon": str(lon), "appid": api_key})
    return f"{base_url}weather?{query}"


def may_recover(error: Exception) -> bool:
    """A wrong key or unknown address stays wrong; busy and failing servers may recover."""
    return not isinstance(error, urllib.error.HTTPError) or error.code == 429 or error.code >= 500


def request_with_retries(fetch: Fetch, urls: Sequence[str], timeout: float, retries: int, backoff: float) -> list[str | None]:
    """The reply body of each URL, or None once ``retries`` further attempts have failed too.

    Each further attempt is made for all failed URLs after one common wait.
    """
    bodies: list[str | None] = [None] * len(urls)
    waiting = list(range(len(urls)))
    for attempt in range(retries + 1):
        failed = []
        for i in waiting:
            try:
                bodies[i] = fetch(urls[i], timeout)
            except Exception as error:
                if may_recover(error):
                    failed.append(i)
        waiting = failed
        if not waiting:
            break
        if attempt < retries:
            time.sleep(backoff * (2**attempt))
    return bodies


def fetch_weather(
    locations: DataFrame,
    base_url: str,
    api_key: str,
    fetch: Fetch = http_get,
    timeout: float = 10.0,
    retries: int = 2,
    backoff: float = 0.5,
    partitions: int | None = None,
) -> DataFrame:
    """Request current weather for every row of ``locations`` (columns ``lat``, ``lon``).

    ``locations`` should hold each location once. ``fetch`` takes a URL and a
    timeout and returns the body; tests pass a stand-in for the service.
    ``partitions`` (default: the cluster's parallelism) bounds how many
    requests are in flight. Output: lat, lon, ok, weather (conditions), main
    (measurements as raw JSON text), coord, name and dt of the reply.
    """
    out_schema = "lat decimal(9,4), lon decimal(9,4), ok boolean, body string"

    def request_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            urls = [weather_url(base_url, lat, lon, api_key) for lat, lon in zip(batch["lat"], batch["lon"])]
            bodies = request_with_retries(fetch, urls, timeout, retries, backoff)
            yield pd.DataFrame(
                {"lat": batch["lat"], "lon": batch["lon"], "ok": [b is not None for b in bodies], "body": bodies}
            )

    # Requests run in parallel across this many tasks. An explicit count is kept as
    # given: adaptive execution would otherwise coalesce a small location table
    # into one partition and send every request from a single task.
    parallel = partitions or locations.sparkSession.sparkContext.defaultParallelism
    spread = locations.select("lat", "lon").repartition(parallel)
    replies = spread.mapInPandas(request_partition, out_schema)
    parsed = replies.withColumn("reply", F.from_json("body", WEATHER_REPLY_SCHEMA, JSON_OPTIONS))
    return parsed.select(
        "lat",
        "lon",
        "ok",
        F.col("reply.weather").alias("weather"),
        F.col("reply.main").alias("main"),
        F.col("reply.coord").alias("coord"),
        F.col("reply.name").alias("name"),
        F.col("reply.dt").alias("dt"),
    )
