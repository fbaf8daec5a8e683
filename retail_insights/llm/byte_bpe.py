"""Byte-level BPE: encode texts to token ids and back.

A word's bytes are symbols in a doubly linked list. A priority queue holds the rank of every
adjacent pair that can merge; the best pair merges first, and queue entries whose symbols have
merged meanwhile are skipped. Decoding concatenates the tokens' byte strings.

Texts are whole rows and Spark spreads them over its tasks. Each Python worker reads the vocabulary
file itself and remembers the ids of some hundred thousand words, as most words recur.

Odd rows: a null text has null ids unless the caller fills it; an empty text has no ids.
"""

from __future__ import annotations

import heapq
import json
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_insights.llm.tables import documents, slices, tokenizer_path

VOCABULARY = "byte_bpe_50k.json"
# Words and pieces, of under 60 characters, that each Python worker remembers: at most some 60 MB
REMEMBERED_WORDS = 250_000
REMEMBERED_PIECES = 100_000

# The word pattern of byte-level BPE vocabularies of this family
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
BLANK_RUN = regex.compile(r" \s|\s ")


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class _Remembered(dict):
    """Packed ids of strings, computed when first asked for; forgets all when full."""

    def __init__(self, encode: Callable[[str], bytes], most: int) -> None:
        super().__init__()
        self.encode, self.most = encode, most

    def __missing__(self, text: str) -> bytes:
        ids = self.encode(text)
        if len(text) < 60:
            if len(self) >= self.most:
                self.clear()
            self[text] = ids
        return ids


class ByteBpe:
    """A byte-level BPE vocabulary read from its JSON file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        letters = byte_letters()
        self.byte_ids = [vocab[letter] for letter in letters]
        self.merges = {}
        for rank, pair in enumerate(merges):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            self.merges.setdefault((vocab[a], vocab[b]), (rank, vocab[a + b]))
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        byte_of = {letter: b for b, letter in enumerate(letters)}
        self.token_bytes = {i: bytes(byte_of[c] for c in token) for token, i in vocab.items()}
        self.token_bytes |= {i: text.encode() for text, i in self.special.items()}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.words = _Remembered(self._encode_word, REMEMBERED_WORDS)
        self.spaced = _Remembered(lambda piece: self._encode_piece(" " + piece), REMEMBERED_PIECES)

    def merge(self, symbols: list[int]) -> list[int]:
        """Merge the symbols of one word, best rank first, leftmost first among equals."""
        count, merges = len(symbols), self.merges
        before, after = list(range(-1, count - 1)), list(range(1, count + 1))
        queue = []
        for i in range(count - 1):
            if found := merges.get((symbols[i], symbols[i + 1])):
                queue.append((found[0], i, found[1], symbols[i], symbols[i + 1]))
        heapq.heapify(queue)
        while queue:
            _, i, merged, a, b = heapq.heappop(queue)
            j = after[i]
            if symbols[i] != a or j >= count or symbols[j] != b:
                continue  # one of the two has merged since
            symbols[i], symbols[j] = merged, -1
            after[i] = k = after[j]
            if k < count:
                before[k] = i
                if found := merges.get((merged, symbols[k])):
                    heapq.heappush(queue, (found[0], i, found[1], merged, symbols[k]))
            h = before[i]
            if h >= 0 and (found := merges.get((symbols[h], merged))):
                heapq.heappush(queue, (found[0], h, found[1], symbols[h], merged))
        return [s for s in symbols if s >= 0]

    def _encode_word(self, word: str) -> bytes:
        return array("i", self.merge([self.byte_ids[b] for b in word.encode()])).tobytes()

    def _encode_piece(self, piece: str) -> bytes:
        return b"".join(map(self.words.__getitem__, WORDS.findall(piece)))

    def encode(self, text: str) -> bytes:
        """Ids of a text as packed 32-bit integers."""
        if self.split_special and any(s in text for s in self.special):
            parts = self.split_special.split(text)
            return b"".join(array("i", [self.special[p]]).tobytes() if p in self.special else self.encode(p) for p in parts)
        if BLANK_RUN.search(text):
            return self._encode_piece(text)
        # A single space between two words always starts the second one
        head, *rest = text.split(" ")
        return self._encode_piece(head) + b"".join(map(self.spaced.__getitem__, rest))

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def vocabulary(path: str) -> ByteBpe:
    """One copy for each Python worker."""
    return ByteBpe(path)


def encode_texts(df: DataFrame, id_col: str, text_col: str, tokenizer_dir: str | None = None, name: str = VOCABULARY) -> DataFrame:
    """``id_col`` and the token ``ids`` of each row's whole text."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = vocabulary(tokenizer_path(name, tokenizer_dir))
        for batch in slices(batches):
            packed = [None if t is None else bpe.encode(t) for t in batch.column(1).to_pylist()]
            sizes = np.array([len(p or b"") // 4 for p in packed], np.int64)
            ends = pa.array(np.concatenate([[0], sizes.cumsum()]).astype(np.int32))
            ids = pa.array(np.frombuffer(b"".join(p or b"" for p in packed), np.int32))
            gone = pa.array([p is None for p in packed])
            lists = pa.ListArray.from_arrays(ends, ids, mask=gone)
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], [id_col, "ids"])

    kind = df.schema[id_col].dataType.simpleString()
    return df.select(id_col, text_col).mapInArrow(encode, f"`{id_col}` {kind}, ids array<int>")


def decode_ids(ids: Column, tokenizer_dir: str | None = None, name: str = VOCABULARY) -> Column:
    """The text of an array of token ids; null where the array is null."""

    @F.pandas_udf("string")
    def decode(column: pd.Series) -> pd.Series:
        bpe = vocabulary(tokenizer_path(name, tokenizer_dir))
        return pd.Series([None if row is None else bpe.decode(row.tolist()) for row in column], dtype=object)

    return decode(ids)


def run_encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    docs = documents(spark, data_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    encoded = encode_texts(docs, "doc_id", "text")
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decode_ids(F.col("ids")), 256).alias("decoded_sha256"),
    )
