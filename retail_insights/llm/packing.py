"""Pack documents into training sequences of fixed length with little padding.

A document's tokens end with a separator. Only documents longer than a sequence are cut; their full
pieces are sequences of their own, so just one remainder per document needs packing. Remainders are
packed in groups of about ``GROUP_ROWS`` documents, dealt by a hash, each of which wastes at most a
part of one sequence more than packing all at once.

Method: documents first go to the fullest bin with room. Then a local search works on the bins
that are not full: it moves a document, exchanges one for one or two for one between the emptiest
bin and a fuller one whenever that raises the sum of squared fills, until the emptiest bin is empty
or no exchange helps. A bin that could not be emptied is tried again after others have changed. The
search ends early when no fewer bins could hold the tokens.

Odd rows: a null or blank text is the separator alone. Repeated ids are packed like other rows.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_insights.llm.tables import documents, slices, tokenizer_path

VOCABULARY = "word_bpe_49k.json"
SEPARATOR = 0
GROUP_ROWS = 20_000
MOST_HELD = 64 << 20  # bytes that a Python worker spends on words it remembers
MARKS = b".,;:!?"
APART = b"\x01"  # stands between words that are encoded together
TOGETHER = 100


class WordTokens:
    """Ids of texts in a vocabulary that drops white space, so words can be encoded one by one."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[bytes, bytes] = {}
        self.held = 0
        self.apart = self.tokenizer.encode(APART.decode(), add_special_tokens=False).ids

    def _encode_words(self, words: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Each word with its packed ids. Many go to the tokenizer as one text, cut again at the id between them."""
        alone = [word for word in words if APART in word or len(self.apart) != 1]
        words = [word for word in words if APART not in word] if len(alone) < len(words) else []
        groups = [words[i : i + TOGETHER] for i in range(0, len(words), TOGETHER)] + [[word] for word in alone]
        between = b" " + APART + b" "
        for group, found in zip(groups, self.tokenizer.encode_batch_fast([between.join(g).decode() for g in groups], add_special_tokens=False)):
            ids = np.array(found.ids, "<u4")
            cuts = np.flatnonzero(ids == self.apart[0]) if len(group) > 1 else np.empty(0, np.int64)
            packed, starts, ends = ids.tobytes(), [0, *(4 * cuts + 4).tolist()], [*(4 * cuts).tolist(), 4 * len(ids)]
            yield from zip(group, map(packed.__getitem__, map(slice, starts, ends)))

    def _learn(self, words: set[bytes]) -> None:
        """Look up words that are new; punctuation after a letter or digit is a token of its own."""
        ended = {w for w in words if w[-1] in MARKS and w[-2:-1].isalnum()}
        new = list(((words - ended) | {part for w in ended for part in (w[:-1], w[-1:])}).difference(self.known))
        for start in range(0, len(new), 10_000):
            self.known.update(self._encode_words(new[start : start + 10_000]))
        self.known.update((w, self.known[w[:-1]] + self.known[w[-1:]]) for w in ended)
        # Two objects and their place take some 150 bytes; ids take about twice as much as the word
        self.held += 150 * len(words) + 3 * sum(map(len, words))

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Packed 32-bit ids of each text."""
        raw = (text.encode() for text in texts)
        # The vocabulary ignores case, but its special tokens do not
        words = [(text if b"<|" in text else text.lower()).split() for text in raw]
        self._learn(set(chain.from_iterable(words)).difference(self.known))
        ids = [b"".join(map(self.known.__getitem__, text)) for text in words]
        if self.held > MOST_HELD:
            self.known, self.held = {}, 0
        return ids


@lru_cache(maxsize=2)
def word_tokens(path: str) -> WordTokens:
    """One copy for each Python worker."""
    return WordTokens(path)


def _first_bins(lengths: np.ndarray, size: int) -> list[list[int]]:
    """Longest first, each to the fullest bin with room."""
    bins: list[list[int]] = []
    rooms: list[tuple[int, int]] = []  # free tokens and bin, sorted
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        at = bisect_left(rooms, (length, -1))
        if at < len(rooms):
            room, b = rooms.pop(at)
        else:
            room, b = size, len(bins)
            bins.append([])
        bins[b].append(item)
        if room > length:
            insort(rooms, (room - length, b))
    return bins


def _gives(items: list[int], lengths: np.ndarray) -> dict[int, tuple[int, ...]]:
    """One or two of the items for each total length that they can have."""
    same: dict[int, list[int]] = {}
    for item in items:
        same.setdefault(int(lengths[item]), []).append(item)
    pairs = combinations([item for alike in same.values() for item in alike[:2]], 2)
    return {int(lengths[i] + lengths[j]): (i, j) for i, j in pairs} | {length: (alike[0],) for length, alike in same.items()}


def _best_exchange(source: int, bins: list[list[int]], home: np.ndarray, fills: np.ndarray, lengths: np.ndarray, size: int):
    """What leaves the source, the bin it goes to and what comes back; None if nothing raises the sum of squares."""
    gives = _gives(bins[source], lengths)
    totals = np.array(sorted(gives))
    is_open = (fills < size) & (fills > 0)
    is_open[source] = False
    others, inside = np.flatnonzero(is_open), np.flatnonzero(is_open[home])
    # Moves come first; an exchange is tried only where no document fits as it is
    for to, back in ((others, np.zeros(len(others), np.int64)), (home[inside], lengths[inside])):
        rest = fills[to] - back
        given = totals[np.searchsorted(totals, size - rest, side="right") - 1]
        after = rest + given
        after[(after > size) | (given <= back) | (after <= fills[source])] = -1
        if len(after) and after.max() > 0:
            at = int(after.argmax())
            return gives[int(given[at])], int(to[at]), (int(inside[at]),) if back[at] else ()
    return None


def _improve(bins: list[list[int]], lengths: np.ndarray, size: int) -> list[list[int]]:
    """Empty bins by exchanges that raise the sum of squared fills."""
    least = -(-int(lengths.sum()) // size)
    fills = np.array([lengths[b].sum() for b in bins], np.int64)
    home = np.empty(len(lengths), np.int64)
    for b, items in enumerate(bins):
        home[items] = b
    live = len(bins)
    stuck: set[int] = set()
    changed = False  # since the first of the stuck bins was tried
    while live > least:
        open_bins = [b for b in np.flatnonzero((fills > 0) & (fills < size)).tolist() if b not in stuck]
        if not open_bins:
            if not changed:
                break
            stuck, changed = set(), False
            continue
        source = min(open_bins, key=lambda b: fills[b])
        while bins[source] and (best := _best_exchange(source, bins, home, fills, lengths, size)):
            given, to, taken = best
            for items, a, b in ((given, source, to), (taken, to, source)):
                for item in items:
                    bins[a].remove(item)
                    bins[b].append(item)
                    home[item] = b
                    fills[a] -= lengths[item]
                    fills[b] += lengths[item]
            changed = True
        if bins[source]:
            stuck.add(source)
        else:
            live -= 1
    return [b for b in bins if b]


def pack_lengths(lengths: np.ndarray, size: int) -> list[list[int]]:
    """Items per bin, for lengths of at most ``size``."""
    lengths = np.asarray(lengths, np.int64)
    return _improve(_first_bins(lengths, size), lengths, size) if len(lengths) else []


def pack_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    size: int = 2048,
    tokenizer_dir: str | None = None,
    name: str = VOCABULARY,
) -> DataFrame:
    """Where every piece of every document goes.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``: a piece holds ``length``
    tokens of its document from ``start`` and lies at ``offset`` in its sequence.
    """

    def tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokens(tokenizer_path(name, tokenizer_dir))
        end = np.array([SEPARATOR], "<u4").tobytes()
        for batch in slices(batches):
            ids = [packed + end for packed in words.encode_all(batch.column(1).to_pylist())]
            sums = [[zlib.crc32(memoryview(p)[i : i + 4 * size]) for i in range(0, len(p), 4 * size)] for p in ids]
            counts = pa.array([len(p) // 4 for p in ids], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), counts, pa.array(sums, pa.list_(pa.int64()))], ["doc_id", "n", "sums"])

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "n"], kind="stable", ignore_index=True)
        rest = (rows["n"] % size).to_numpy()
        partial = np.flatnonzero(rest)
        bins = pack_lengths(rest[partial], size)
        sequence, offset = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        for number, items in enumerate(bins):
            at = 0
            for item in items:
                sequence[partial[item]], offset[partial[item]] = number, at
                at += rest[partial[item]]
        full = (rows["n"] // size).to_numpy()
        return pd.DataFrame(
            {
                "doc_id": rows["doc_id"],
                "n": rows["n"],
                "sums": rows["sums"],
                "rest_sequence": (int(key[0]) << 40) + sequence,
                "rest_offset": offset,
                "full_sequence": (int(key[0]) << 40) + len(bins) + full.cumsum() - full,
            }
        )

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    groups = max(1, docs.count() // GROUP_ROWS)
    encoded = rows.mapInArrow(tokens, "doc_id long, n long, sums array<bigint>")
    dealt = encoded.withColumn("group", F.pmod(F.xxhash64("doc_id", "n", "sums"), F.lit(groups)))
    packed = dealt.groupBy("group").applyInPandas(
        pack, "doc_id long, n long, sums array<bigint>, rest_sequence long, rest_offset long, full_sequence long"
    )
    pieces = packed.select("*", F.posexplode("sums").alias("piece", "ids_crc32"))
    start = F.col("piece").cast("long") * size
    whole = F.col("n") - start >= size
    return pieces.select(
        "doc_id",
        "piece",
        start.alias("start"),
        F.least(F.col("n") - start, F.lit(size)).cast("long").alias("length"),
        "ids_crc32",
        F.when(whole, F.col("full_sequence") + F.col("piece")).otherwise(F.col("rest_sequence")).alias("sequence_id"),
        F.when(whole, F.lit(0)).otherwise(F.col("rest_offset")).cast("long").alias("offset"),
    )


def run_pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(documents(spark, data_dir))
