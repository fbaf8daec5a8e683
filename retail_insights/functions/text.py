"""Text cleaning for export and profile columns.

All helpers are built from native Spark expressions (no Python UDFs), so they
run vectorised inside generated code on the executors.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OTHER = "Other"

# Largest epoch-millisecond value written back as a date: 9999-12-31 23:59:59.999 UTC.
MAX_EPOCH_MILLIS = 253402300799999

DEFAULT_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def blank_to_other(c: Column) -> Column:
    """NULL or exactly '' becomes 'Other'; every other text, blanks included, stays."""
    return F.coalesce(F.nullif(c, F.lit("")), F.lit(OTHER))


def fill_blanks(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Relabel NULL or empty text as 'Other' in the listed text columns.

    Applying it twice gives the same result as once. Only string columns may be
    listed: filling a numeric column with text would change its type.
    """
    columns = list(columns)
    types = dict(df.dtypes)
    for name in columns:
        if types.get(name) != "string":
            raise ValueError(f"fill_blanks works on text columns; {name!r} is {types.get(name)}")
    return df.withColumns({name: blank_to_other(F.col(name)) for name in columns})


def no_commas(c: Column) -> Column:
    """Every ',' replaced by '_'; NULL stays NULL."""
    return F.translate(c, ",", "_")


def replace_commas(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace every comma with an underscore in the listed text columns."""
    return df.withColumns({name: no_commas(F.col(name)) for name in columns})


def location_key(lat: Column, lng: Column) -> Column:
    """Latitude text directly followed by longitude text; NULL if either is NULL.

    This is a text key: '10.5000' and '10.5' differ. Joining on it is a known
    hazard, which is why weather lookups compare decimals instead.
    """
    return F.concat(lat, lng)


def normalize_timestamp(c: Column, fmt: str = DEFAULT_TIMESTAMP_FORMAT) -> Column:
    """Normalise mixed date and timestamp text; text it cannot convert is kept.

    The first matching rule wins:

    1. NULL stays NULL.
    2. Text containing 'T' and at least 19 characters: every 'T' becomes a
       space and the first 19 characters are kept. Fractions and zone offsets
       are dropped, not converted.
    3. Text of 10 to 18 ASCII digits is epoch milliseconds and is written in
       UTC with ``fmt``, independent of the session time zone. Values past the
       year 9999 are kept unchanged.
    4. Anything else is returned unchanged.
    """
    millis = F.when(c.rlike(r"^[0-9]{10,18}\z"), c.try_cast("bigint"))
    utc_wall_clock = F.timestamp_add(
        "MILLISECOND", millis, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    )
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(c.contains("T") & (F.length(c) >= 19), F.substring(F.translate(c, "T", " "), 1, 19))
        .when(millis.between(F.lit(0), F.lit(MAX_EPOCH_MILLIS)), F.date_format(utc_wall_clock, fmt))
        .otherwise(c)
    )
