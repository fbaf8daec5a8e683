"""Find phrases: word sequences that occur together more often than their parts would by chance.

Every phrase of two and three words is counted, in each language on its own. A frequent word gets a
number, so a phrase packs into one whole number. Each task counts its phrases in quotient filters,
one for each range of scrambled keys, and the filters of a range are merged wherever they come from.
A phrase cannot be more frequent than its words, so rare words need no numbers.

At most ``most_words`` words of at most ``LONGEST_WORD`` bytes get numbers, which bounds the table of
words sent to the tasks. Phrases that hold other words are counted as text. Both ways are exact.

Odd rows: a null text has no words, and a null language counts as ``und``. Repeated rows count each time.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_insights.llm.quotient_filter import merge_counts, pack_filter, scramble, unpack_filter, unscramble
from retail_insights.llm.tables import documents, ensure_checkpoint_dir, sized_slices

MOST_WORDS = 500_000
LONGEST_WORD = 64
HELD = 1_000_000  # counters in a task before they are sent on, and in a range when all are merged
HELD_WORDS = 200_000  # the same for words
BREAK = b"."
BREAKS = bytes.maketrans(b",;:!?\n\x0b\x0c\r", BREAK * 9)
UNKNOWN, BROKEN = 0, -1


def split_words(texts: Iterable[bytes | None]) -> list[bytes]:
    """Lower-case words in order, with a ``BREAK`` wherever a phrase must end."""
    joined = b"\n".join(text or b"" for text in texts).lower().translate(BREAKS)
    return joined.replace(BREAK, b" . ").split()


def _by_language(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    for batch in sized_slices(batches, "text"):
        texts: dict[str, list[bytes | None]] = {}
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            texts.setdefault(lang, []).append(text)
        for lang, group in texts.items():
            yield lang, split_words(group)


def _rows(counts: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
    for lang, found in counts.items():
        columns = [pa.array([lang] * len(found)), pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "count"])


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words with their counts; a null word stands for all words of its language."""
    counts: dict[str, Counter] = {}
    for lang, words in _by_language(batches):
        found = counts.setdefault(lang, Counter())
        found.update(words)
        found[None] += len(words) - found.pop(BREAK, 0)
        if sum(map(len, counts.values())) > HELD_WORDS:
            yield from _rows(counts)
            counts = {}
    yield from _rows(counts)


class _Numbers(dict):
    """Number of each known word, 0 for others."""

    def __missing__(self, word: bytes) -> int:
        return UNKNOWN


class WordNumbers:
    """Numbers, from 1, of the words of each language."""

    def __init__(self, langs: pa.Array, words: pa.Array) -> None:
        self.langs, self.words = langs, words
        self.bits = max(1, len(words).bit_length())

    @cached_property
    def of_language(self) -> dict[str, _Numbers]:
        """Built once in each Python worker that counts."""
        found: dict[str, _Numbers] = {}
        for number, (lang, word) in enumerate(zip(self.langs.to_pylist(), self.words.cast(pa.binary()).to_pylist()), 1):
            found.setdefault(lang, _Numbers({BREAK: BROKEN}))[word] = number
        return found

    def numbers(self, lang: str, words: list[bytes]) -> np.ndarray:
        """A number for each word and two breaks at the end."""
        known = self.of_language.get(lang) or _Numbers({BREAK: BROKEN})
        return np.append(np.fromiter(map(known.__getitem__, words), np.int64, len(words)), [BROKEN, BROKEN])

    def text(self, keys: np.ndarray) -> tuple[pa.Array, pa.Array]:
        """Language and text of packed phrases."""
        parts = [(keys >> np.uint64(shift * self.bits) & np.uint64((1 << self.bits) - 1)).astype(np.int64) for shift in (2, 1, 0)]
        words = [self.words.take(pa.array(part - 1, mask=part == 0)) for part in parts]
        return self.langs.take(pa.array(parts[0] - 1)), pc.binary_join_element_wise(*words, " ", null_handling="skip")


def packed_phrases(numbers: np.ndarray, bits: int) -> np.ndarray:
    """Keys of all phrases of two and three numbered words; the missing third word is 0."""
    first, second, third = (numbers[i : len(numbers) - 2 + i] for i in range(3))
    pairs = (first > 0) & (second > 0)
    keys = (first[pairs].astype(np.uint64) << np.uint64(2 * bits)) | (second[pairs].astype(np.uint64) << np.uint64(bits))
    last = third[pairs]
    return np.concatenate([keys, keys[last > 0] | last[last > 0].astype(np.uint64)])


def _numbered_phrases(texts: DataFrame, numbered, total: int, least: int) -> DataFrame:
    """Frequent phrases of numbered words, from merged quotient filters."""
    bits = 3 * numbered.value.bits
    range_bits = min(bits - 1, max(0, (2 * total // HELD).bit_length()))
    rest = bits - range_bits
    bounds = (np.arange(1 << range_bits, dtype=np.uint64) << np.uint64(rest)) if range_bits else np.zeros(1, np.uint64)

    def filters(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        starts = np.append(np.searchsorted(keys, bounds), len(keys))
        used = np.flatnonzero(np.diff(starts))
        low = keys & np.uint64((1 << rest) - 1)
        packed = [pack_filter(low[starts[i] : starts[i + 1]], counts[starts[i] : starts[i + 1]], rest) for i in used]
        return pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(packed, pa.binary())], ["range", "filter"])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[tuple[np.ndarray, np.ndarray]] = []
        for lang, words in _by_language(batches):
            keys = packed_phrases(numbered.value.numbers(lang, words), numbered.value.bits)
            parts.append(np.unique(scramble(keys, bits), return_counts=True))
            if sum(len(keys) for keys, _ in parts) > HELD:
                parts = [merge_counts(parts)]
                if len(parts[0][0]) > HELD // 2:
                    yield filters(*parts.pop())
        yield filters(*merge_counts(parts))

    def merge(key: tuple, rows: pa.Table) -> pa.Table:
        keys, counts = merge_counts(unpack_filter(f.as_py(), rest) for f in rows["filter"])
        often = counts >= least
        high = np.uint64(int(key[0].as_py()) << rest)
        langs, phrases = numbered.value.text(unscramble(keys[often] | high, bits))
        return pa.table([langs, phrases, pa.array(counts[often], pa.int64())], ["lang", "phrase", "count"])

    shards = texts.mapInArrow(count, "range long, filter binary")
    return shards.groupBy("range").applyInArrow(merge, "lang string, phrase string, count long")


def _other_phrases(texts: DataFrame, numbered, least: int) -> DataFrame:
    """Frequent phrases that hold a word without a number, counted as text."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in _by_language(batches):
            numbers = numbered.value.numbers(lang, words)
            found: Counter = Counter()
            for size in (2, 3):
                window = np.lib.stride_tricks.sliding_window_view(numbers, size)
                starts = np.flatnonzero((window.min(1) == UNKNOWN))
                found.update(b" ".join(words[i : i + size]) for i in starts.tolist())
            yield from _rows({lang: found})

    counts = texts.mapInArrow(count, "lang string, phrase string, count long")
    return counts.groupBy("lang", "phrase").agg(F.sum("count").alias("count")).where(F.col("count") >= least)


def _first_rows(rows: DataFrame, groups: list[str], order: list[Column], most: int) -> DataFrame:
    """The first ``most`` rows of each group with their ``rank``; a large group is first thinned in many parts."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for by in ([*groups, F.pmod(F.xxhash64(*rows.columns), F.lit(parts))], groups):
        rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
        rows = rows.withColumn("rank", rank).where(F.col("rank") <= most)
    return rows


def mine_phrases(docs: DataFrame, least: int = 10, most: int = 2000, most_words: int = MOST_WORDS) -> DataFrame:
    """The strongest phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``docs`` holds ``text`` and ``lang``. A phrase occurs ``a`` times, at least ``least``; ``l`` and ``r`` are the counts
    of its two parts where it is cut, and ``n`` counts all words of the language. Its score is a million
    times ``a * a / (l * r)``, rounded down, at the cut that gives the lowest. A phrase inside a longer one
    that makes up half of its occurrences or more is left out.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    words = texts.mapInArrow(_count_words, "lang string, phrase string, count long").groupBy("lang", "phrase").agg(F.sum("count").alias("count"))
    words = words.where((F.col("count") >= least) | F.col("phrase").isNull()).checkpoint()
    totals = words.where(F.col("phrase").isNull()).select("lang", F.col("count").alias("n"))
    words = words.where(F.col("phrase").isNotNull())
    short = words.where(F.octet_length("phrase") <= LONGEST_WORD).orderBy(F.desc("count")).limit(most_words)
    table = short.select("lang", "phrase").toArrow().combine_chunks()
    columns = [c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in table.columns]
    numbered = docs.sparkSession.sparkContext.broadcast(WordNumbers(*columns))
    phrases = _numbered_phrases(texts, numbered, totals.agg(F.sum("n")).first()[0] or 0, least)
    if words.count() > table.num_rows:
        phrases = phrases.union(_other_phrases(texts, numbered, least))
    phrases = phrases.withColumn("words", F.split("phrase", " ")).checkpoint()

    counts = words.union(phrases.select("lang", "phrase", "count"))
    part = lambda start, size: F.array_join(F.slice("words", start, size), " ")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    cuts = cuts.select("lang", "phrase", F.col("count").alias("a"), "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.size("words")).alias("right"))
    cuts = cuts.join(counts.toDF("lang", "left", "l"), ["lang", "left"]).join(counts.toDF("lang", "right", "r"), ["lang", "right"])
    whole = {name: F.col(name).cast("decimal(19,0)") for name in "alr"}
    cuts = cuts.withColumns({"_above": whole["a"] * whole["a"] * 1_000_000, "_below": whole["l"] * whole["r"]})
    lowest = F.min(F.struct(F.expr("_above div _below").alias("score"), "k", "l", "r"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(lowest.alias("cut"))

    longer = phrases.where(F.size("words") == 3).select("lang", "count", F.explode(F.array(part(F.lit(1), F.lit(2)), part(F.lit(2), F.lit(2)))).alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("count").alias("longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < 50 * F.col("a"), F.lit(True)))
    kept = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    best = _first_rows(kept, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], most)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def run_mine_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language over all documents."""
    return mine_phrases(documents(spark, data_dir))
