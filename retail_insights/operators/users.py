"""The user side of the reports: one current record per user."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.weather import coordinate
from .latest import latest_per_key

GEO_LAT = "address.geo.lat"
GEO_LNG = "address.geo.lng"


def current_users(user_profiles: DataFrame, *columns: str, **expressions: Column) -> DataFrame:
    """One row per user id: the record with the latest ``fetched_at``.

    With no arguments every record column is kept, in the records' order.
    Otherwise the result holds ``id``, the named ``columns`` and the named
    ``expressions`` (for instance ``city=F.col("address.city")``). Naming
    only what a report needs matters: the latest record is picked as one
    struct, so anything not projected first is read and shuffled.
    """
    if not columns and not expressions:
        return latest_per_key(user_profiles, ["id"], "fetched_at").select(*user_profiles.columns)
    wanted = [c for c in columns if c != "id"]
    projected = user_profiles.select(
        "id", *wanted, *[e.alias(n) for n, e in expressions.items()], "fetched_at"
    )
    latest = latest_per_key(projected, ["id"], "fetched_at")
    return latest.select("id", *wanted, *expressions.keys())


def user_location(users: DataFrame, lat: str = GEO_LAT, lng: str = GEO_LNG) -> DataFrame:
    """Adds the user's coordinates as decimals, ``loc_lat`` and ``loc_lon``.

    ``lat`` and ``lng`` name the coordinate text columns (by default inside
    the nested address). NULL when the address, its geo part or a coordinate
    is missing or unreadable; such users match no weather reply.
    """
    return users.withColumns({"loc_lat": coordinate(F.col(lat)), "loc_lon": coordinate(F.col(lng))})
