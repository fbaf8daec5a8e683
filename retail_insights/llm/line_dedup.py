"""Drop lines that many documents repeat, such as menus, licence lines and shared passages.

A line's key is the line without outer ASCII blanks, with A-Z in lower case. Keys of at least
``min_chars`` characters found in at least ``min_docs`` documents keep their lines only in the
largest document id holding them.

Method: key hashes are range-partitioned with a secondary sort by document, so that one
streaming pass meets the keeper of each key first and never holds more than the first few
documents of a key. The document id is part of the range, so a key that a third of all documents
hold is spread over many partitions; a summary of two rows per partition tells neighbours how such
a key goes on. Texts stay where they are: the result is one compressed bitmap of kept lines per
document that loses any.

Odd rows: a null text is one empty line. A row without an id keeps all lines and does not count.
Rows that share an id count as one document, each with a bitmap of its own text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from retail_insights.llm.tables import documents, ensure_checkpoint_dir, slices

BLANKS = " \t\n\v\f\r"
ENTRIES = "line_key binary, doc long, text_key long, n_lines int, places binary"
RUNS = "part int, place int, line_key binary, docs long, top long, last long"


def _line_entries(min_chars: int):
    """One row per long line key of a document, with the places of its lines."""

    def entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for doc, text_key, text in zip(*(column.to_pylist() for column in batch.columns)):
                lines = text.split("\n")
                found: dict[bytes, list[int]] = {}
                for place, line in enumerate(lines):
                    if len(line) >= min_chars and len(line := line.strip(BLANKS)) >= min_chars:
                        found.setdefault(xxhash.xxh3_128_digest(line.encode().lower()), []).append(place)
                rows += [(key, doc, text_key, len(lines), np.array(at, "<i4").tobytes()) for key, at in found.items()]
            columns = list(zip(*rows)) or [()] * 5
            kinds = (pa.binary(), pa.int64(), pa.int64(), pa.int32(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], ["line_key", "doc", "text_key", "n_lines", "places"]
            )

    return entries


def _outer_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first and last key of a sorted partition, with how many documents hold them here."""
    first, run = None, None
    for batch in slices(batches, 10_000):
        for key, doc in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if run is None or key != run[0]:
                first = first or run
                run = [key, 1, doc, doc]
            elif doc != run[3]:
                run[1] += 1
                run[3] = doc
    part = TaskContext.get().partitionId()
    rows = [(part, place, *r) for place, r in enumerate((first, run)) if r]
    columns = list(zip(*rows)) or [()] * 6
    kinds = (pa.int32(), pa.int32(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
    yield pa.RecordBatch.from_arrays(
        [pa.array(c, k) for c, k in zip(columns, kinds)], ["part", "place", "line_key", "docs", "top", "last"]
    )


def _across_partitions(runs: list) -> dict[int, dict[bytes, tuple[int, int]]]:
    """Per partition, the whole document count and the keeper of its outer keys."""
    chains: list[list] = []
    for run in sorted(runs, key=lambda r: (r.part, r.place)):
        if chains and chains[-1][-1].line_key == run.line_key:
            chains[-1].append(run)
        else:
            chains.append([run])
    known: dict[int, dict[bytes, tuple[int, int]]] = {}
    for chain in chains:
        docs = sum(r.docs for r in chain) - sum(a.last == b.top for a, b in zip(chain, chain[1:]))
        for run in chain:
            known.setdefault(run.part, {})[bytes(run.line_key)] = (docs, chain[0].top)
    return known


def _dropped_places(min_docs: int, known: dict[int, dict[bytes, tuple[int, int]]]):
    """Stream sorted entries; pass on those of repeated keys outside the keeper."""

    def dropped(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        outer = known.get(TaskContext.get().partitionId(), {})
        key, top, last, docs, repeated, waiting = None, None, None, 0, False, []
        for batch in slices(batches, 10_000):
            keys, ids = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            rest = batch.select(["doc", "text_key", "n_lines", "places"])
            out, late = [], []
            for i, (k, doc) in enumerate(zip(keys, ids)):
                if k != key:
                    key, last, docs, waiting = k, None, 0, []
                    total, top = outer.get(k, (0, doc))
                    repeated = total >= min_docs
                if doc != last:
                    docs, last = docs + 1, doc
                    if not repeated and docs >= min_docs:
                        repeated = True
                        late += waiting
                        waiting = []
                if doc != top:
                    if repeated:
                        out.append(i)
                    else:
                        waiting.append(rest.slice(i, 1))
            yield from late
            yield rest.take(pa.array(out, pa.int64()))

    return dropped


@F.pandas_udf(BinaryType())
def _bitmap(places: pd.Series, n_lines: pd.Series) -> pd.Series:
    def pack(parts: Iterable[bytes], n: int) -> bytes:
        keep = np.ones(n, bool)
        keep[np.frombuffer(b"".join(parts), "<i4")] = False
        return zlib.compress(np.packbits(keep).tobytes())

    return pd.Series([pack(p, n) for p, n in zip(places, n_lines)], dtype=object)


@F.pandas_udf(StringType())
def _kept_text(text: pd.Series, bitmap: pd.Series) -> pd.Series:
    def keep(value: str, packed: bytes) -> str:
        lines = value.split("\n")
        bits = np.unpackbits(np.frombuffer(zlib.decompress(packed), np.uint8), count=len(lines))
        return "\n".join([line for line, bit in zip(lines, bits.tolist()) if bit])

    return pd.Series([None if b is None else keep(t, b) for t, b in zip(text, bitmap)], dtype=object)


def line_bitmaps(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 40, min_docs: int = 5
) -> DataFrame:
    """Bitmaps of the lines to keep: ``doc, text_key, n_lines, n_dropped, bitmap``.

    Only documents that lose a line have a row. ``text_key`` is Spark's ``xxhash64`` of the text
    and ``bitmap`` a zlib-compressed bit per line, first line first.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("doc"), F.xxhash64(text).alias("text_key"), text.alias("text")
    )
    order = ["line_key", F.desc("doc")]
    entries = rows.mapInArrow(_line_entries(min_chars), ENTRIES)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = entries.repartitionByRange(parts, *order).sortWithinPartitions(*order).checkpoint()
    runs = ordered.select("line_key", "doc").mapInArrow(_outer_runs, RUNS).collect()
    dropped = ordered.mapInArrow(
        _dropped_places(min_docs, _across_partitions(runs)), "doc long, text_key long, n_lines int, places binary"
    )
    return (
        dropped.groupBy("doc", "text_key")
        .agg(F.max("n_lines").alias("n_lines"), F.collect_set("places").alias("places"))
        .select(
            "doc",
            "text_key",
            "n_lines",
            F.expr("aggregate(places, 0L, (n, p) -> n + octet_length(p) div 4)").cast("int").alias("n_dropped"),
            _bitmap("places", "n_lines").alias("bitmap"),
        )
    )


def drop_repeated_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_chars: int = 40,
    min_docs: int = 5,
    dropped_col: str | None = None,
) -> DataFrame:
    """``docs`` with repeated lines removed from the text; other rows and columns stay as they are.

    ``dropped_col`` names an added column with the number of lines removed, in place of any of that name.
    """
    bitmaps = line_bitmaps(docs, id_col, text_col, min_chars, min_docs).select(
        F.col("doc").alias("_doc"), F.col("text_key").alias("_key"), "n_dropped", "bitmap"
    )
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.struct("*").alias("_row"), F.col(id_col).cast("long").alias("_doc"), F.xxhash64(text).alias("_key"))
    joined = rows.join(bitmaps, ["_doc", "_key"], "left")
    old = F.col("_row").getField(text_col)
    new = F.when(F.col("bitmap").isNull(), old).otherwise(
        _kept_text(F.when(F.col("bitmap").isNotNull(), old), F.col("bitmap"))
    )
    columns = [(new if c == text_col else F.col("_row").getField(c)).alias(c) for c in docs.columns if c != dropped_col]
    if dropped_col:
        columns.append(F.coalesce("n_dropped", F.lit(0)).cast("long").alias(dropped_col))
    return joined.select(*columns)


def run_drop_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines kept of every document: counts and a digest of the remaining text."""
    docs = documents(spark, data_dir).select(
        "doc_id",
        F.coalesce("text", F.lit("")).alias("text"),
        (F.length("text") - F.length(F.replace("text", F.lit("\n"))) + 1).alias("n_lines"),
    )
    return drop_repeated_lines(docs, dropped_col="n_dropped").select(
        "doc_id",
        F.coalesce("n_lines", F.lit(1)).cast("long").alias("n_lines"),
        "n_dropped",
        F.sha2("text", 256).alias("kept_sha256"),
    )
