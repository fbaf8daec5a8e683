"""Parquet tables in the session catalog: create, save, evolve and merge.

Tables are Parquet tables in a named database, created if missing. Each write
that replaces a table goes to a new folder below ``<database location>/<table>``,
and the table is pointed there once the write is complete, so a failed write
leaves the old table as it was. Earlier folders stay until someone removes
them. A later session that does not know the table (for instance with an
in-memory catalog) adopts the newest complete folder. The schema goes to the
catalog as a ``StructType``, so every type, nested ones included, is kept as it is.

Tables that must fit together are published as one release (``publish_release``):
all are written first, then a list of their folders is stored as the table
``releases``. That one step is the switch. Pointing the tables themselves to
the new folders follows from the list and can be repeated at any time.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class SchemaConflict(ValueError):
    """An incoming column has a type other than the table's column of that name."""


def table_name(database: str, table: str) -> str:
    return f"`{database}`.`{table}`"


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the database if it does not exist, optionally at a given location."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def _parts(name: str) -> tuple[str, str]:
    database, table = name.split(".", 1)
    return database.strip("`"), table.strip("`")


def table_path(spark: SparkSession, name: str) -> str:
    """The folder of table ``database.table``: the table's name below the database's location."""
    database, table = _parts(name)
    return spark.catalog.getDatabase(database).locationUri.rstrip("/") + "/" + table


def _new_version(spark: SparkSession, name: str, kind: str = "v") -> str:
    return f"{table_path(spark, name)}/{kind}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _written_at(folder: str) -> str:
    """When a version was begun; later ones compare larger."""
    found = re.search(r"/[a-z]+([0-9]{20})-[0-9a-f]+/?\Z", folder)
    return found.group(1) if found else ""


def _latest_version(spark: SparkSession, name: str) -> str | None:
    """The newest folder of the table that was written completely, on its own or in a published release."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    base = hadoop.Path(table_path(spark, name))
    files = base.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(base):
        return None
    names = [s.getPath().toString() for s in files.listStatus(base) if s.getPath().getName().startswith("v")]
    versions = [v for v in names if files.exists(hadoop.Path(v, "_SUCCESS"))]
    database, table = _parts(name)
    if table != RELEASES:
        versions += [folder for released, folder in _released_folders(spark, database) if released == table]
    return max(versions, key=_written_at, default=None)


def create_table(spark: SparkSession, name: str, schema: T.StructType) -> bool:
    """Create a Parquet table with ``schema`` unless it exists. True if created.

    A folder left by an earlier session is adopted with its rows.
    """
    if spark.catalog.tableExists(name):
        return False
    folder = _latest_version(spark, name) or _new_version(spark, name)
    spark.catalog.createTable(name, path=folder, source="parquet", schema=schema)
    return True


def save_table(df: DataFrame, name: str, mode: str = "overwrite", allow_empty: bool = True) -> DataFrame:
    """Write ``df`` as the Parquet table ``name`` and return the stored table.

    ``overwrite`` makes a rerun replace the table instead of adding rows. The
    table changes only after all rows are written, and not at all if there are
    none and ``allow_empty`` is off.
    """
    spark = df.sparkSession
    if mode != "overwrite" and spark.catalog.tableExists(name):
        df.write.format("parquet").mode(mode).saveAsTable(name)
        return spark.table(name)
    folder = _new_version(spark, name)
    df.write.parquet(folder)
    written = spark.read.parquet(folder)
    if not allow_empty and written.isEmpty():
        raise ValueError(f"no rows for {name}; the table is left as it was")
    return _point_table(spark, name, folder)


def _point_table(spark: SparkSession, name: str, folder: str) -> DataFrame:
    """Let the table read a folder that is complete."""
    stored = spark.read.parquet(folder).schema
    if spark.catalog.tableExists(name) and spark.table(name).schema == stored:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(name, path=folder, source="parquet", schema=stored)
    return spark.table(name)


RELEASES = "releases"
Build = Callable[[Mapping[str, DataFrame]], DataFrame]


def _released_folders(spark: SparkSession, database: str) -> list[tuple[str, str]]:
    """Tables of the current release and their folders."""
    newest = _latest_version(spark, table_name(database, RELEASES))
    return [tuple(row) for row in spark.read.parquet(newest).select("table_name", "folder").collect()] if newest else []


def publish_release(spark: SparkSession, database: str, builds: Mapping[str, Build]) -> dict[str, DataFrame]:
    """Write all tables anew, then publish them together; returns them as published.

    ``builds`` gives for each table a function of the tables written before it. A run that fails
    before the last table is complete changes none of the published ones, and a run on the same input
    replaces them by the same rows.
    """
    written: dict[str, DataFrame] = {}
    folders = []
    for table, build in builds.items():
        folder = _new_version(spark, table_name(database, table), "release")
        build(written).write.parquet(folder)
        written[table] = spark.read.parquet(folder)
        folders.append((table, folder))
    listed = spark.createDataFrame(folders, "table_name string, folder string").coalesce(1)
    save_table(listed, table_name(database, RELEASES))
    restore_release(spark, database)
    return released_tables(spark, database)


def restore_release(spark: SparkSession, database: str) -> None:
    """Point the tables to the current release, except those that were replaced on their own since.

    Ends a switch that a lost session began, and tells a new session about the tables.
    """
    for table, folder in _released_folders(spark, database):
        name = table_name(database, table)
        described = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'") if spark.catalog.tableExists(name) else None
        location = described.first() if described is not None else None
        if location is None or _written_at(location["data_type"]) < _written_at(folder):
            _point_table(spark, name, folder)


def released_tables(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    """The tables of the current release, all from the same run, even while another run publishes."""
    return {table: spark.read.parquet(folder) for table, folder in _released_folders(spark, database)}


def detached(df: DataFrame) -> DataFrame:
    """``df`` with its lineage cut by a reliable checkpoint.

    Needed before overwriting a table the result was computed from, and
    useful for a result that many later steps read. The
    checkpoint goes to the session's checkpoint folder, which on a cluster is a
    shared file system that survives the loss of executors.
    """
    if df.sparkSession.sparkContext.getCheckpointDir() is None:
        raise RuntimeError("set a checkpoint folder on the shared file system (SparkContext.setCheckpointDir)")
    return df.checkpoint(eager=True)


def evolve_table(spark: SparkSession, name: str, incoming: DataFrame) -> list[str]:
    """Append ``incoming`` to table ``name``, first adding its new columns.

    Columns are matched by name ignoring case, in any order. New columns are
    added as nullable at the end of the table, so earlier rows read NULL in
    them; columns the batch lacks are NULL in its rows. An incoming column
    whose type differs from the table's is rejected before anything is written,
    and a batch with no new columns leaves the schema as it is. Returns the
    names of the added columns.
    """
    existing = {f.name.lower(): f for f in spark.table(name).schema.fields}
    conflicts = [
        f"{f.name}: table {existing[f.name.lower()].dataType.simpleString()}, batch {f.dataType.simpleString()}"
        for f in incoming.schema.fields
        if f.name.lower() in existing and existing[f.name.lower()].dataType.simpleString() != f.dataType.simpleString()
    ]
    if conflicts:
        raise SchemaConflict("type conflicts, nothing written: " + "; ".join(conflicts))
    added = [f for f in incoming.schema.fields if f.name.lower() not in existing]
    if added:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in added)
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({columns})")
        spark.catalog.refreshTable(name)
    by_lower = {f.name.lower(): f.name for f in incoming.schema.fields}
    target = spark.table(name).schema.fields
    aligned = incoming.select(
        *[
            (F.col(by_lower[f.name.lower()]) if f.name.lower() in by_lower else F.lit(None).cast(f.dataType)).alias(
                f.name
            )
            for f in target
        ]
    )
    aligned.write.insertInto(name)
    return [f.name for f in added]


def merge_latest(
    spark: SparkSession, name: str, incoming: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Merge ``incoming`` into table ``name`` keeping exactly the latest record per key.

    A record replaces the stored one only when its ``order_by`` value is
    strictly later, so exact repeats and reruns change nothing, and merging
    any split of the input in any order ends with the same table. The table is
    created on first use. The merged result is checkpointed before it
    overwrites the table it was read from.
    """
    create_table(spark, name, incoming.schema)
    stored = spark.table(name).select(*incoming.columns).withColumn("_stored", F.lit(1))
    both = stored.unionByName(incoming.withColumn("_stored", F.lit(0)))
    rest = [c for c in incoming.columns if c not in keys]
    picked = F.max_by(F.struct(*rest), F.struct(F.col(order_by), F.col("_stored"))).alias("_latest")
    merged = both.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in rest])
    merged = detached(merged.select(*incoming.columns))
    return save_table(merged, name, "overwrite")
