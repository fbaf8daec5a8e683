"""Sales files arriving over time, processed with Structured Streaming.

Daily sales files land in a folder (``<landing>/incoming/*.csv``). A file's
name and its modification time are where a line came from and when it was
loaded, so every line gets ``file_name`` (the path below the landing folder)
and ``loaded_at`` (the file's modification time as a UTC wall-clock time).
The file source reads each file once and, with a checkpoint folder, resumes
after a stop with the files it has not processed yet.

Every job keeps its result as a named table, given as ``database.table``.
Results are exactly once: a Parquet sink keeps a log of committed batches, and
the tables of ``sources.batch_tables`` take a batch that runs again after a
failure as the same batch.

Checkpoint folders must be on a shared file system that outlives executors.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.parsing import customer_key, money, num, order_year_month, strict_date, year_month
from ..operators.joins import spread_join
from ..operators.users import current_users
from ..operators.weather import label_users, labels_by_location
from ..sources.batch_tables import BATCH, BEFORE, PART, add_to_totals, current, ensure_partitioned, log_batch, logged
from ..sources.catalog import table_name, table_path
from ..sources.files import CSV_OPTIONS
from ..sources.schemas import SALES_COLUMNS, SALES_TEXT_SCHEMA

BATCH_BYTES = 1 << 30


def file_name_below(path: Column, levels: int = 2) -> Column:
    """The last ``levels`` parts of a file's URL as plain text, e.g. 'incoming/sales_20240101_a_00.csv'."""
    encoded = F.substring_index(path, "/", -levels)
    # In the path of a URL, unlike in its query, '+' stands for itself
    decoded = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
    return F.when(encoded.contains("%"), decoded).otherwise(encoded)


def utc_wall_clock(instant: Column) -> Column:
    """An instant as a time without zone in UTC, whatever the session time zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch)


def read_sales_stream(
    spark: SparkSession,
    landing_dir: str,
    pattern: str = "incoming/*.csv",
    max_files_per_trigger: int | None = None,
    schema: T.StructType = SALES_TEXT_SCHEMA,
) -> DataFrame:
    """Stream of sales lines from CSV files arriving in ``landing_dir``.

    Files are taken oldest first by modification time. Columns: the six text
    columns, then ``file_name`` and ``loaded_at``.

    A batch takes ``BATCH_BYTES`` of files, or ``max_files_per_trigger`` files if given. Every batch has a fixed
    cost and may read whole stored tables, so their number follows the amount of data, not the number of files.
    """
    folder, _, files = pattern.rpartition("/")
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if max_files_per_trigger is None else ("maxFilesPerTrigger", max_files_per_trigger)
    # The files of a batch are looked up one by one, by default in a task for each of them
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", 2 * spark.sparkContext.defaultParallelism)
    stream = (
        spark.readStream.schema(schema)
        .options(**CSV_OPTIONS)
        .option("enforceSchema", "false")
        .option(*limit)
        # Files listed for later batches, enough to fill the next one
        .option("maxCachedFiles", 100_000)
        .option("latestFirst", "false")
        # File times are delivery times; a backfill may deliver old files, so none is too old.
        .option("maxFileAge", "36500d")
        # A folder is listed at once; a pattern in the path would make a root of every file
        .option("pathGlobFilter", files)
        .csv(f"{landing_dir.rstrip('/')}/{folder}")
    )
    lines = stream.select(
        *schema.fieldNames(),
        file_name_below(F.col("_metadata.file_path"), pattern.count("/") + 1).alias("file_name"),
        utc_wall_clock(F.col("_metadata.file_modification_time")).alias("loaded_at"),
    )
    # By default some thirty small files make a task, and each task writes a piece for every task of the next step
    return lines.coalesce(2 * spark.sparkContext.defaultParallelism)


def _writer(df: DataFrame, checkpoint: str, available_now: bool):
    w = df.writeStream.option("checkpointLocation", checkpoint)
    return w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")


def _for_each_batch(
    df: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool
):
    query = _writer(df, checkpoint, available_now).outputMode("append").foreachBatch(process).start()
    if available_now:
        query.awaitTermination()
    return query


def _kept(process: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """``process`` with its batch stored while it runs, for a batch that is read several times."""

    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            process(batch, batch_id)
        finally:
            batch.unpersist()

    return run


# --- Ingest as delivered -------------------------------------------------------------


def ingest_sales_files(
    spark: SparkSession,
    landing_dir: str,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Append every line of newly arrived files to ``table``, exactly once.

    A file already read is never read again; a resent file under another
    name is a new file. Returns the streaming query (finished when ``available_now``).
    """
    stream = read_sales_stream(spark, landing_dir, max_files_per_trigger=max_files_per_trigger)
    writer = _writer(stream, checkpoint, available_now).format("parquet").option("path", f"{table_path(spark, table)}/stream")
    query = writer.outputMode("append").toTable(table)
    if available_now:
        query.awaitTermination()
        spark.catalog.refreshTable(table)
    return query


# --- First deliveries only ---------------------------------------------------------------


def log_new_lines(batch: DataFrame, table: str, batch_id: int) -> None:
    """Store the lines of a batch that no earlier batch has stored, each from its earliest copy.

    Copies are equal in the six data columns, NULL equal to NULL. Lines lie in partitions by order month, those
    without a readable date in one of their own, so a batch is compared with the months it has lines of, not with
    everything ever delivered. ``table`` is all that is remembered of earlier batches.
    """
    spark = batch.sparkSession
    first = F.min(F.struct("loaded_at", "file_name")).alias("first")
    firsts = batch.groupBy(*SALES_COLUMNS).agg(first).select(*SALES_COLUMNS, "first.file_name", "first.loaded_at")
    firsts = firsts.withColumn(PART, F.coalesce(order_year_month("order_date"), F.lit("none"))).persist()
    try:
        ensure_partitioned(spark, table, firsts.withColumn(BATCH, F.lit(batch_id).cast("long")).schema, BATCH, PART)
        months = [row[0] for row in firsts.select(PART).distinct().collect()]  # at most one value per partition
        earlier = current(spark, table).where((F.col(BATCH) != batch_id) & F.col(PART).isin(months)).alias("earlier")
        same = [F.col(f"new.{c}").eqNullSafe(F.col(f"earlier.{c}")) for c in [*SALES_COLUMNS, PART]]
        log_batch(firsts.alias("new").join(earlier, reduce(Column.__and__, same), "left_anti"), table, batch_id, PART)
    finally:
        firsts.unpersist()


def new_lines(spark: SparkSession, table: str) -> DataFrame:
    """The lines that ``log_new_lines`` has stored, each once."""
    return logged(spark, table).drop(PART)


def dedup_sales_files(
    spark: SparkSession,
    landing_dir: str,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Append only the first delivery of each six-column line value, however late a copy comes.

    Copies inside one batch resolve to the earliest one; copies of lines stored by an earlier batch are
    dropped. Read the result with ``new_lines``.
    """
    stream = read_sales_stream(spark, landing_dir, max_files_per_trigger=max_files_per_trigger)
    return _for_each_batch(stream, lambda batch, batch_id: log_new_lines(batch, table, batch_id), checkpoint, available_now)


# --- Running totals per customer ---------------------------------------------------------

CUSTOMER_PARTS = 64


def customer_totals_stream(
    spark: SparkSession,
    landing_dir: str,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    parts: int = CUSTOMER_PARTS,
):
    """Keep per-customer line counts and amounts in ``table`` up to date as files arrive.

    Each batch is summed per customer first and then added to the stored totals, of which only the
    partitions of its customers are rewritten. ``parts`` is their number; keep it for the life of the table.
    """
    stream = read_sales_stream(spark, landing_dir, max_files_per_trigger=max_files_per_trigger)
    keyed = stream.withColumn("customer_id", customer_key("customer_id")).where(F.col("customer_id").isNotNull())

    def add(batch: DataFrame, batch_id: int) -> None:
        totals = batch.groupBy("customer_id").agg(
            F.count(F.lit(1)).alias("lines"), F.sum(money("price")).alias("amount"), F.max("loaded_at").alias("last_loaded_at")
        )
        part = F.pmod(F.xxhash64("customer_id"), F.lit(parts)).cast("int")
        add_to_totals(totals, table, ["customer_id"], part, batch_id, ["lines", "amount"], ["last_loaded_at"])

    return _for_each_batch(keyed, add, checkpoint, available_now)


def customer_totals(spark: SparkSession, table: str) -> DataFrame:
    """Current totals per customer key."""
    return current(spark, table).select(
        "customer_id", "lines", F.round("amount", 2).cast("double").alias("sales_amount"), "last_loaded_at"
    )


# --- Daily sales that take corrections ---------------------------------------------------


@dataclass(frozen=True)
class RestatedTables:
    """Tables of the restated daily sales in one database."""

    database: str

    @property
    def lines(self) -> str:
        """Every distinct line that counts."""
        return table_name(self.database, "restated_lines")

    @property
    def totals(self) -> str:
        return table_name(self.database, "restated_daily_totals")

    @property
    def corrections(self) -> str:
        return table_name(self.database, "daily_sales_corrections")


def restate_daily_sales_stream(
    spark: SparkSession,
    landing_dir: str,
    tables: RestatedTables,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Keep lines and amount per order day right, however old the lines of a file are.

    Each distinct six-column line value counts once, wherever and however often it is delivered; a
    table remembers all of them. A batch changes only the days that its new lines belong to.
    Days that had been reported before are logged with their old and new totals. Totals are sums over a
    set of lines, so neither the order of the files nor their grouping matters.
    """
    stream = read_sales_stream(spark, landing_dir, max_files_per_trigger=max_files_per_trigger)
    dated = stream.where(strict_date("order_date").isNotNull())

    def restate(batch: DataFrame, batch_id: int) -> None:
        log_new_lines(batch, tables.lines, batch_id)
        lines = current(spark, tables.lines).where(F.col(BATCH) == batch_id).withColumn("order_day", strict_date("order_date"))
        totals = lines.groupBy("order_day").agg(F.count(F.lit(1)).alias("lines"), F.sum(money("price")).alias("amount"))
        add_to_totals(totals, tables.totals, ["order_day"], year_month(F.col("order_day")), batch_id, ["lines", "amount"])
        changed = current(spark, tables.totals).where((F.col(BATCH) == batch_id) & F.col(f"{BEFORE}.lines").isNotNull())
        corrections = changed.select(
            "order_day",
            F.col(f"{BEFORE}.lines").alias("old_lines"),
            F.col("lines").alias("new_lines"),
            F.round(f"{BEFORE}.amount", 2).cast("double").alias("old_amount"),
            F.round("amount", 2).cast("double").alias("new_amount"),
        )
        log_batch(corrections, tables.corrections, batch_id)

    return _for_each_batch(dated, restate, checkpoint, available_now)


def restated_daily_sales(spark: SparkSession, tables: RestatedTables) -> DataFrame:
    """Lines and amount per order day as known now."""
    return current(spark, tables.totals).select("order_day", "lines", F.round("amount", 2).cast("double").alias("sales_amount"))


# --- Daily sales with a lateness limit -----------------------------------------------------


@dataclass(frozen=True)
class DailyTables:
    """Tables of the daily sales job in one database."""

    database: str

    @property
    def open_days(self) -> str:
        """Totals of every day so far, and the latest load time seen."""
        return table_name(self.database, "daily_running_totals")

    @property
    def daily(self) -> str:
        return table_name(self.database, "daily_sales")

    @property
    def late(self) -> str:
        return table_name(self.database, "late_sales_lines")


DAILY_SCHEMA = T.StructType(
    [
        T.StructField("order_day", T.DateType()),
        T.StructField("lines", T.LongType()),
        T.StructField("sales_amount", T.DoubleType()),
        T.StructField(BATCH, T.LongType()),
    ]
)
AT_END = -1  # the batch number of days that were closed because the input ended


def _close_at(order_day: Column, max_delay_days: int) -> Column:
    return F.timestamp_add("DAY", F.lit(1 + max_delay_days), order_day.cast("timestamp_ntz"))


def _close_days(spark: SparkSession, tables: DailyTables, batch_id: int, max_delay_days: int | None) -> None:
    """Append the days whose limit has passed, or all remaining ones, to the daily table."""
    totals = current(spark, tables.open_days)
    closed = totals.where(F.col("lines").isNotNull())
    if max_delay_days is not None:
        seen = totals.select(F.max("seen")).scalar()
        closed = closed.where(_close_at(F.col("order_day"), max_delay_days) <= F.lit(seen))
    done = current(spark, tables.daily).where(F.col(BATCH) != batch_id).select("order_day")
    closed = closed.join(done, "order_day", "left_anti")
    log_batch(closed.select("order_day", "lines", F.round("amount", 2).cast("double").alias("sales_amount")), tables.daily, batch_id)


def daily_sales_stream(
    spark: SparkSession,
    landing_dir: str,
    tables: DailyTables,
    checkpoint: str,
    max_delay_days: int = 7,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Daily lines and amount, each day emitted once after its lateness limit.

    A line with a valid order date counts for its day when it was loaded
    before the day's start plus ``1 + max_delay_days`` days and the day is not
    written yet; other lines go to the late-lines table with their delay in days. Each micro-batch adds
    its on-time lines to the running totals, one row per day, and then appends every day whose limit the
    latest load time has passed (files arrive in load order). ``finish_daily_sales`` closes the remaining
    days at the end of the input.
    """
    ensure_partitioned(spark, tables.daily, DAILY_SCHEMA, BATCH)
    stream = read_sales_stream(spark, landing_dir, max_files_per_trigger=max_files_per_trigger)

    def store(batch: DataFrame, batch_id: int) -> None:
        dated = batch.withColumn("order_day", strict_date("order_date"))
        # A day already written stays as it is: lines of a file that comes out of load order are late too
        written = current(spark, tables.daily).where(F.col(BATCH) != batch_id).select("order_day", F.lit(True).alias("_written"))
        on_time = (F.col("loaded_at") < _close_at(F.col("order_day"), max_delay_days)) & F.col("_written").isNull()
        delay = F.datediff(F.to_date("loaded_at"), F.col("order_day")).alias("delay_days")
        late = F.struct(*SALES_COLUMNS, "file_name", "loaded_at", delay)
        # The lines are read once. Of those that count only the day and the amount are kept, of late ones everything
        lines = dated.join(F.broadcast(written), "order_day", "left").select(
            "loaded_at",
            F.when(on_time, F.col("order_day")).alias("order_day"),
            F.when(on_time, money("price")).alias("amount"),
            F.when(F.col("order_day").isNotNull() & ~on_time, late).alias("late"),
        ).persist()
        try:
            log_batch(lines.where(F.col("late").isNotNull()).select("late.*"), tables.late, batch_id)
            counted = lines.where(F.col("order_day").isNotNull()).groupBy("order_day").agg(
                F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("amount")
            )
            # The latest load time of all lines is kept with a day that no line has
            clock = lines.agg(F.max("loaded_at").alias("seen")).where(F.col("seen").isNotNull())
            clock = clock.withColumn("order_day", F.lit("0001-01-01").cast("date"))
            totals = counted.unionByName(clock, allowMissingColumns=True)
            add_to_totals(totals, tables.open_days, ["order_day"], year_month(F.col("order_day")), batch_id, ["lines", "amount"], ["seen"])
        finally:
            lines.unpersist()
        _close_days(spark, tables, batch_id, max_delay_days)

    return _for_each_batch(stream, store, checkpoint, available_now)


def finish_daily_sales(spark: SparkSession, tables: DailyTables) -> None:
    """Close every remaining day: the input has ended, so no on-time line can still arrive."""
    _close_days(spark, tables, AT_END, None)


def daily_sales(spark: SparkSession, tables: DailyTables) -> DataFrame:
    return logged(spark, tables.daily)


def late_lines(spark: SparkSession, tables: DailyTables) -> DataFrame:
    return logged(spark, tables.late)


# --- Enrichment with users and weather -------------------------------------------------------


def enrich_sales_stream(
    spark: SparkSession,
    landing_dir: str,
    user_table: str,
    weather_table: str,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Append arriving lines of known customers, enriched with profile and weather, to ``table``.

    ``user_table`` holds user records as fetched and ``weather_table`` one reply per location. Every
    micro-batch reads both anew, so what is stored between two batches counts from the next one on.
    Only users with a line in the batch are looked up, and a hot customer's lines are dealt over
    several tasks. Read the result with ``logged``.
    """
    stream = read_sales_stream(spark, landing_dir, max_files_per_trigger=max_files_per_trigger)
    keyed_stream = stream.select(customer_key("customer_id").alias("id"), *SALES_COLUMNS).where(F.col("id").isNotNull())

    def store(keyed: DataFrame, batch_id: int) -> None:
        buyers = keyed.select("id").distinct()
        records = current(spark, user_table).join(buyers, "id", "left_semi")
        users = current_users(
            records, "name", city=F.col("address.city"), lat=F.col("address.geo.lat"), lng=F.col("address.geo.lng")
        )
        users = label_users(users, labels_by_location(current(spark, weather_table)), "lat", "lng").select("id", "name", "city", "Weather")
        joined = spread_join(keyed, users, ["id"], SALES_COLUMNS, "inner")
        out = joined.select(
            "id", "name", "city", "order_id", "product_id",
            num("quantity").alias("quantity"), num("price").alias("price"), "order_date", "Weather",
        )
        log_batch(out, table, batch_id)

    return _for_each_batch(keyed_stream, _kept(store), checkpoint, available_now)
