"""Named tables that take each batch of a stream exactly once.

A stream may run its last batch again after a failure. Two kinds of tables bear that:

* a log keeps every batch as a partition of its own, which a repeated batch replaces;
* a table of totals remembers with each row the batch that changed it last and the totals before that.
  A repeated batch starts from those, so nothing counts twice.

Totals lie in partitions by key. A batch reads and rewrites only the partitions of the keys it touches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .catalog import table_path

BATCH = "batch_id"
PART = "part"
BEFORE = "before"


def ensure_partitioned(spark: SparkSession, name: str, schema: T.StructType, *parts: str) -> None:
    """Create the table if the session does not know it; rows in its folder are kept.

    Writing to it replaces only the partitions that the written rows belong to.
    """
    if spark.catalog.tableExists(name):
        return
    fields = [f for f in schema.fields if f.name not in parts] + [schema[p] for p in parts]
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    spark.sql(
        f"CREATE TABLE {name} ({columns}) USING parquet OPTIONS (partitionOverwriteMode 'dynamic') "
        f"PARTITIONED BY ({', '.join(f'`{p}`' for p in parts)}) LOCATION '{table_path(spark, name)}/by_{'_'.join(parts)}'"
    )


def current(spark: SparkSession, name: str) -> DataFrame:
    """The table as stored now; another session, such as that of a stream, may have written to it."""
    spark.catalog.refreshTable(name)
    return spark.table(name)


def replace_partitions(df: DataFrame, name: str, *parts: str) -> None:
    """Write ``df`` in place of the partitions that its rows belong to."""
    ensure_partitioned(df.sparkSession, name, df.schema, *parts)
    columns = df.sparkSession.table(name).columns
    df.select(*columns).write.mode("overwrite").insertInto(name)


def log_batch(df: DataFrame, name: str, batch_id: int, *parts: str) -> None:
    """Store the rows of one batch, further parted by ``parts``; a repeated batch replaces what it stored before."""
    replace_partitions(df.withColumn(BATCH, F.lit(batch_id).cast("long")), name, BATCH, *parts)


def logged(spark: SparkSession, name: str) -> DataFrame:
    """The rows of all batches."""
    return current(spark, name).drop(BATCH)


def add_to_totals(
    changes: DataFrame,
    name: str,
    keys: Sequence[str],
    part: Column,
    batch_id: int,
    sums: Sequence[str] = (),
    latest: Sequence[str] = (),
) -> None:
    """Add a batch's totals, one row per key, to the stored ones.

    ``sums`` add up and ``latest`` keep the largest value, NULL counting as no value. ``part`` gives the partition
    from the keys, which must not be NULL.
    """
    spark = changes.sparkSession
    measures = [*sums, *latest]
    # Totals are few next to the rows they sum up; many tiny tasks would cost more than the work itself
    changes = changes.select(*keys, *measures).withColumn(PART, part).coalesce(2 * spark.sparkContext.defaultParallelism).persist()
    try:
        kinds = {m: changes.schema[m].dataType for m in measures}
        empty = F.struct(*[F.lit(None).cast(kinds[m]).alias(m) for m in measures])
        ensure_partitioned(spark, name, changes.withColumns({BATCH: F.lit(0).cast("long"), BEFORE: empty}).schema, PART)
        touched = [row[0] for row in changes.select(PART).distinct().collect()]  # at most one value per partition
        if not touched:
            return
        stored = current(spark, name).where(F.col(PART).isin(touched))
        old = stored.select(*keys, PART, F.struct(*measures, BATCH, BEFORE).alias("_old"))
        new = changes.select(*keys, PART, F.struct(*measures).alias("_new"))
        # Each partition is merged and written by one task, so it stays one file
        both = old.unionByName(new, allowMissingColumns=True).repartition(PART)
        merged = both.groupBy(PART, *keys).agg(*[F.first(side, ignorenulls=True).alias(side) for side in ("_old", "_new")])
        repeated = F.col(f"_old.{BATCH}") == batch_id
        base = F.when(repeated, F.col(f"_old.{BEFORE}")).when(F.col("_old").isNotNull(), F.struct(*[F.col(f"_old.{m}") for m in measures]))

        def total(measure: str) -> Column:
            before, added = F.col(f"_base.{measure}"), F.col(f"_new.{measure}")
            if measure in latest:
                return F.greatest(before, added)
            return F.coalesce((before + added).cast(kinds[measure]), before, added)

        is_new = F.col("_new").isNotNull()
        rows = merged.withColumn("_base", base).select(
            *keys,
            *[F.when(is_new, total(m)).otherwise(F.col(f"_old.{m}")).alias(m) for m in measures],
            F.when(is_new, F.lit(batch_id).cast("long")).otherwise(F.col(f"_old.{BATCH}")).alias(BATCH),
            F.when(is_new, F.coalesce("_base", empty)).otherwise(F.col(f"_old.{BEFORE}")).alias(BEFORE),
            PART,
        )
        replace_partitions(rows, name, PART)
    finally:
        changes.unpersist()
