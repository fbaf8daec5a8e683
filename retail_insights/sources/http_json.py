"""Records from JSON replies of a web service, fetched on the executors.

Given a DataFrame of URLs (for instance the pages of a user listing), each
URL is requested once by the task holding it, with the same timeout and
bounded retries as the weather client. A reply that is a JSON array gives one
row per element; a single object gives one row. Parsing happens in the JVM
with a declared schema. A URL whose every attempt fails ends the job, since
silently missing user records would drop their sales from every report.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .files import JSON_OPTIONS
from .schemas import USER_SCHEMA
from .weather_service import Fetch, http_get, request_with_retries


class FetchFailed(RuntimeError):
    """A URL gave no reply after all retries."""


def fetch_json_records(
    urls: DataFrame,
    schema: T.StructType = USER_SCHEMA,
    fetch: Fetch = http_get,
    timeout: float = 30.0,
    retries: int = 2,
    backoff: float = 0.5,
) -> DataFrame:
    """Rows of ``schema`` from the JSON replies of the URLs in column ``url``."""

    def request_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bodies = []
            for url in batch["url"]:
                [body] = request_with_retries(fetch, [url], timeout, retries, backoff)
                if body is None:
                    raise FetchFailed("a listing page gave no reply after retries")
                bodies.append(body)
            yield pd.DataFrame({"body": bodies})

    replies = urls.select("url").mapInPandas(request_partition, "body string")
    options = {k: v for k, v in JSON_OPTIONS.items() if k != "multiLine"}
    as_list = F.when(
        F.ltrim(F.col("body")).startswith("["), F.from_json("body", T.ArrayType(schema), options)
    ).otherwise(F.array(F.from_json("body", schema, options)))
    return replies.select(F.inline(as_list))
