"""Every version of each user's profile, with the time it was valid.

The profile service is polled again and again, and most replies bring nothing
new. ``usermaster_history`` keeps one row per version and, as ``seen_at``, every
time at which that version was fetched. So the table holds all that was ever
learned, and a record that arrives late, between two known ones, can split a
version or move its start. The result depends on the set of records alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.batch_tables import PART, current, replace_partitions
from ..sources.catalog import ensure_database, table_name

PROFILE_COLUMNS = ["name", "username", "email", "phone", "website", "address", "company"]
HISTORY = "usermaster_history"
PARTS = 64


def profile_versions(records: DataFrame) -> DataFrame:
    """Versions from records of ``id``, the profile columns and ``fetched_at``.

    A record starts a version when a profile column differs from the record before it, NULL being
    equal to NULL. Records that differ but were fetched at the same time are taken in a fixed order.
    """
    distinct = records.select("id", F.struct(*PROFILE_COLUMNS).alias("profile"), "fetched_at").distinct()
    in_time = Window.partitionBy("id").orderBy("fetched_at", F.xxhash64("profile"))
    starts = (~F.col("profile").eqNullSafe(F.lag("profile").over(in_time))).cast("int")
    numbered = distinct.withColumn("starts", starts).withColumn("version", F.sum("starts").over(in_time).cast("int"))
    versions = numbered.groupBy("id", "version").agg(
        F.first("profile").alias("profile"),
        F.min("fetched_at").alias("valid_from"),
        F.array_sort(F.collect_set("fetched_at")).alias("seen_at"),
    )
    until = F.lead("valid_from").over(Window.partitionBy("id").orderBy("version"))
    return versions.select("id", "version", "profile.*", "valid_from", until.alias("valid_to"), "seen_at")


def merge_user_history(records: DataFrame, database: str, parts: int = PARTS) -> DataFrame:
    """Merge user records into ``usermaster_history`` and return the history.

    Records may come in any order and in any number of runs, and merging the same ones again changes
    nothing. Users lie in ``parts`` partitions by their id, of which only those with new records are read and
    rewritten; keep the number for the life of the table.
    """
    spark = records.sparkSession
    ensure_database(spark, database)
    name = table_name(database, HISTORY)
    part = F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
    records = records.where(F.col("id").isNotNull()).select("id", *PROFILE_COLUMNS, "fetched_at")
    known = records
    if spark.catalog.tableExists(name):
        touched = [row[0] for row in records.select(part).distinct().collect()]
        stored = current(spark, name).where(F.col(PART).isin(touched))
        known = records.unionByName(stored.select("id", *PROFILE_COLUMNS, F.explode("seen_at").alias("fetched_at")))
    replace_partitions(profile_versions(known).withColumn(PART, part), name, PART)
    return user_history(spark, database)


def user_history(spark: SparkSession, database: str) -> DataFrame:
    """One row per version: the profile, ``valid_from`` and ``valid_to``, which is NULL for the latest."""
    return current(spark, table_name(database, HISTORY)).select("id", "version", *PROFILE_COLUMNS, "valid_from", "valid_to")
