"""Weather replies keyed by location, and the condition at each user's location.

The weather service is asked once per user location. Locations are compared as
``decimal(9,4)`` numbers rather than as joined text, so '-3.125' and '-3.1250'
meet and '1.1'+'23.4' cannot collide with '1.12'+'3.4'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import OTHER
from ..functions.weather import condition_label, coordinate
from .joins import spread_join
from .latest import latest_per_key
from .users import GEO_LAT, GEO_LNG, user_location

REPLY_COLUMNS = ["fetched_at", "coord", "weather", "main", "name", "dt"]


def latest_replies(weather_replies: DataFrame) -> DataFrame:
    """One reply per requested location: the one fetched last.

    Columns: lat, lon (decimal(9,4) of the request), then the reply's
    fetched_at, coord, weather, main, name and dt unchanged. Locations whose
    text cannot be read keep a NULL key rather than being dropped.
    """
    replies = weather_replies.select(
        coordinate(F.col("req_lat")).alias("lat"),
        coordinate(F.col("req_lon")).alias("lon"),
        *REPLY_COLUMNS,
    )
    return latest_per_key(replies, ["lat", "lon"], "fetched_at")


def labels_by_location(replies_by_location: DataFrame) -> DataFrame:
    """Primary condition label per location, from one reply per location (lat, lon, weather)."""
    return replies_by_location.select("lat", "lon", condition_label(F.col("weather")).alias("Weather"))


def location_labels(weather_replies: DataFrame) -> DataFrame:
    """Primary condition label of the latest reply per location: (lat, lon, Weather)."""
    return labels_by_location(latest_replies(weather_replies))


def label_users(users: DataFrame, labels: DataFrame, lat: str = GEO_LAT, lng: str = GEO_LNG) -> DataFrame:
    """Adds ``Weather`` from a (lat, lon, Weather) table with one row per location.

    ``lat`` and ``lng`` name the users' coordinate text columns. 'Other' when
    the user has no readable coordinates or no label exists there. ``users``
    holds one row per user, so the result does too.
    """
    labels = labels.withColumnsRenamed({"lat": "loc_lat", "lon": "loc_lon"})
    joined = spread_join(user_location(users, lat, lng), labels, ["loc_lat", "loc_lon"], ["id"])
    return joined.withColumn("Weather", F.coalesce(F.col("Weather"), F.lit(OTHER))).drop("loc_lat", "loc_lon")


def users_with_weather_label(
    users: DataFrame, weather_replies: DataFrame, lat: str = GEO_LAT, lng: str = GEO_LNG
) -> DataFrame:
    """Adds ``Weather``: the primary condition at the user's location.

    'Other' when the user has no readable coordinates, no reply exists there,
    or the reply lists no condition or a blank one. The label table has one
    row per location, so the left join adds no rows.
    """
    return label_users(users, location_labels(weather_replies), lat, lng)
