"""Small helpers that the text operators share."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_insights.sources.tables import read_table


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it, whatever the case."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Use the shared folder that the session names; set one only where there is none."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        context.setCheckpointDir(folder or os.path.join(os.getcwd(), "spark-warehouse", "checkpoints"))


def slices(batches: Iterable[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in pieces of at most ``rows``, so that Python objects stay few."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def fold(key: Column, folds: int) -> Column:
    """A row's fold from the CRC-32 of its key as text; the same on every run and cluster."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def python_fold(key: object, folds: int) -> int:
    return zlib.crc32(str(key).encode()) % folds


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file; each process looks in its own TOKENIZER_DIR unless told otherwise."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def sized_slices(batches: Iterable[pa.RecordBatch], column: str, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in pieces of about ``most_bytes`` of a text or binary column; a longer value is a piece of its own."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
