"""Show what each filter of a corpus adds to the others, whatever order they run in.

For each part of the corpus and each filter there is a sorted list of the ids that fail it. Lists are cut
into ranges of ids, one merge of a range's lists tells how many ids each combination of lists shares, and
the sums over all ranges give the size of every union and difference. So no order of filters is ever
run. The merge skips ahead in doubling steps where one list has ids that no other list has.

Odd rows: null texts count as empty and a null part as ''. Rows without an id take no part. Rows that
share an id and a part count as one document, which fails what any of them fails.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_insights.llm.tables import documents, ensure_checkpoint_dir, sized_slices
from retail_insights.sources.tables import read_table

CAPITALS = bytes(range(65, 91))
SYMBOLS = b"#$%&*|"
NOT_CAPITALS = bytes(set(range(256)) - set(CAPITALS))
# The filters by letter, in the order of their bits in ``fails``. Repeats are found across documents.
FEW_WORDS, FEW_DISTINCT, MANY_CAPITALS, HAS_SYMBOL, REPEATED = range(5)
LETTERS = "ABCDE"
GOOD, TOXIC = 5, 6
FIRST = 7  # ids that hold a text first


def failed_tests(text: bytes, length: int) -> int:
    """Bits of the tests that a text of ``length`` code points fails by itself."""
    words = text.split()
    capitals = len(text.translate(None, NOT_CAPITALS))
    tests = (len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * capitals > 5 * length, any(s in text for s in SYMBOLS))
    return sum(failed << bit for bit, failed in enumerate(tests))


def tested_texts(docs: DataFrame) -> DataFrame:
    """``doc_id, part, fails`` and a digest of each text, for tests that need one text only."""

    def test(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sized_slices(batches, "text"):
            texts = batch.column("text").to_pylist()
            fails = [failed_tests(text, length) for text, length in zip(texts, batch.column("length").to_pylist())]
            digests = [hashlib.blake2b(text, digest_size=16).digest() for text in texts]
            columns = [batch.column("doc_id"), batch.column("part"), pa.array(fails, pa.int32()), pa.array(digests)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "fails", "digest"])

    text = F.coalesce("text", F.lit(""))
    rows = docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("source", F.lit("")).alias("part"),
        F.length(text).alias("length"),
        text.cast("binary").alias("text"),
    )
    return rows.mapInArrow(test, "doc_id long, part string, fails int, digest binary")


def gallop(ids: list[int], at: int, bound: int) -> int:
    """The first place from ``at`` on with an id of ``bound`` or more, found in doubling steps."""
    step = 1
    while at + step < len(ids) and ids[at + step] < bound:
        at += step
        step *= 2
    return bisect_left(ids, bound, at, min(at + step + 1, len(ids)))


def without(ids: list[int], others: list[int]) -> list[int]:
    """The sorted ids that are not among the sorted others."""
    kept, start, at = [], 0, 0
    while start < len(ids):
        at = gallop(others, at, ids[start]) if at < len(others) else at
        if at == len(others):
            return kept + ids[start:]
        stop = gallop(ids, start, others[at])
        kept += ids[start:stop]
        start = stop + (stop < len(ids) and ids[stop] == others[at])
    return kept


def shared_counts(lists: list[list[int]]) -> Counter:
    """How many ids are in exactly each combination of the sorted lists, given as bits."""
    found: Counter = Counter()
    places = {which: 0 for which, ids in enumerate(lists) if ids}
    while places:
        heads = {which: lists[which][at] for which, at in places.items()}
        lowest = min(heads.values())
        holders = [which for which, head in heads.items() if head == lowest]
        if len(holders) == 1:
            which, at = holders[0], places[holders[0]]
            others = [head for head in heads.values() if head != lowest]
            places[which] = gallop(lists[which], at, min(others)) if others else len(lists[which])
            found[1 << which] += places[which] - at
        else:
            found[sum(1 << which for which in holders)] += 1
            for which in holders:
                places[which] += 1
        for which in holders:
            if places[which] == len(lists[which]):
                del places[which]
    return found


def _count_range(ids: np.ndarray, parts: pa.Array, fails: np.ndarray, marks: np.ndarray, counts: dict[str, Counter]) -> None:
    """Add the combinations of one range of ids, its rows sorted by id."""
    first, good, toxic = (np.unique(ids[marks == mark]).tolist() for mark in (FIRST, GOOD, TOXIC))
    named = parts.dictionary_encode()
    codes = pc.fill_null(named.indices, -1).to_numpy(zero_copy_only=False)
    for code, part in enumerate(named.dictionary.to_pylist()):
        mine = codes == code
        members = np.unique(ids[mine]).tolist()
        failing = [np.unique(ids[mine & (fails >> bit & 1 == 1)]).tolist() for bit in range(REPEATED)]
        found = shared_counts([*failing, without(members, first), good, toxic])
        failed = Counter({lists: n for lists, n in found.items() if lists & 31})
        failed[0] = len(members) - failed.total()
        counts.setdefault(part, Counter()).update(failed)


def _count_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by id. The last id of a batch waits for the next, which may hold more of it."""
    counts: dict[str, Counter] = {}
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest is not None else table
        if not table.num_rows:
            continue
        ids = table["doc_id"].to_numpy()
        stop = int(np.searchsorted(ids, ids[-1]))
        _count_table(table.slice(0, stop), counts)
        rest = table.slice(stop).group_by(table.column_names).aggregate([])
    if rest is not None:
        _count_table(rest, counts)
    rows = [(part, lists, n) for part, found in counts.items() for lists, n in found.items()]
    columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.string(), pa.int32(), pa.int64()))]
    if rows:
        yield pa.RecordBatch.from_arrays(columns, ["part", "lists", "count"])


def _count_table(table: pa.Table, counts: dict[str, Counter]) -> None:
    if table.num_rows:
        parts = pa.concat_arrays([chunk.cast(pa.string()) for chunk in table["part"].chunks])
        _count_range(table["doc_id"].to_numpy(), parts, table["fails"].to_numpy(), table["mark"].to_numpy(), counts)


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes at each step of each order, for each ``source`` of ``docs``.

    Returns ``part, filter_order, step`` with these numbers of documents: ``kept`` after the step, ``removed`` by it,
    ``redundant`` ones that fail it but were removed before, ``unique_fails`` that fail no other
    filter, ``good_lost`` and ``toxic_lost`` among the removed, by ``labels``, and ``shapley``, what the
    filter removes in all orders together. Filters: A few words, B few distinct words, C many capitals,
    D holds a symbol, E repeats the text of a smaller id.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    tested = tested_texts(docs).checkpoint()
    listed = lambda rows, mark: rows.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.lit(None).cast("string").alias("part"), F.lit(0).alias("fails"), F.lit(mark).alias("mark")
    )
    lists = tested.select("doc_id", "part", "fails", F.lit(0).alias("mark"))
    lists = lists.union(listed(tested.groupBy("digest").agg(F.min("doc_id").alias("doc_id")), FIRST))
    lists = lists.union(listed(labels.where("quality = 1 AND doc_id IS NOT NULL"), GOOD))
    lists = lists.union(listed(labels.where("toxic = 1 AND doc_id IS NOT NULL"), TOXIC))
    ranges = lists.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    counts = ranges.mapInArrow(_count_ranges, "part string, lists int, count long")
    counts = counts.groupBy("part", "lists").agg(F.sum("count").alias("count"))
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("lists", "count")).alias("found"))  # at most 128 each

    steps = [
        F.struct(F.lit("".join(order)).alias("filter_order"), F.lit(step + 1).alias("step"), F.lit(1 << LETTERS.index(order[step])).alias("own"),
                 F.lit(sum(1 << LETTERS.index(f) for f in order[:step])).alias("before"))
        for order in permutations(LETTERS)
        for step in range(len(LETTERS))
    ]

    def total(holds, times=lambda lists: F.lit(1)) -> Column:
        """Documents whose lists pass the test."""
        counted = lambda x: F.when(holds(x["lists"]), x["count"] * times(x["lists"])).otherwise(0)
        return F.aggregate("found", F.lit(0).cast("long"), lambda before, x: before + counted(x))

    own, before = F.col("plan.own"), F.col("plan.before")
    fails = lambda lists: lists.bitwiseAND(own) != 0
    removed = lambda lists: fails(lists) & (lists.bitwiseAND(before) == 0)
    labelled = lambda bit: total(lambda lists: removed(lists) & (lists.bitwiseAND(1 << bit) != 0))
    # Of the filters that a document fails, each comes first in equally many orders
    orders = len(steps) // len(LETTERS)
    first_in = F.array(*[F.lit(orders // max(1, failed)) for failed in range(len(LETTERS) + 1)])
    return parts.withColumn("plan", F.explode(F.array(*steps))).select(
        "part",
        "plan.filter_order",
        "plan.step",
        total(lambda lists: lists.bitwiseAND(own.bitwiseOR(before)) == 0).alias("kept"),
        total(removed).alias("removed"),
        total(lambda lists: fails(lists) & ~removed(lists)).alias("redundant"),
        total(lambda lists: lists.bitwiseAND(31) == own).alias("unique_fails"),
        labelled(GOOD).alias("good_lost"),
        labelled(TOXIC).alias("toxic_lost"),
        total(fails, lambda lists: F.get(first_in, F.bit_count(lists.bitwiseAND(31)))).alias("shapley"),
    )


def run_audit_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five filters in all 120 orders over all documents, for each source."""
    return audit_filters(documents(spark, data_dir), read_table(spark, data_dir, "labels"))
