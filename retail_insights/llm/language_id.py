"""Predict the language of texts, word first.

A word seen in training scores each language by its log frequency there. An unseen word falls back
to the longest character n-grams of it that were seen, from four characters down to one. A text
gets the language with the largest sum, and its share of the summed likelihoods as score.

The model is fitted on at most about ``DOCS_PER_LANGUAGE`` texts per language, chosen by a hash of
the id; every text is scored whole.

Odd rows: null texts and texts without a letter are ``und`` with score 0, and so is every text when
there is nothing to learn from.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_insights.llm.tables import documents, fold, slices

DOCS_PER_LANGUAGE = 1000
LONGEST_GRAM = 4
REMEMBERED = 300_000
LETTER = regex.compile(r"\p{L}")
# ASCII characters that separate words
_APART = bytes(32 if b < 128 and not chr(b).isalpha() else b for b in range(256))


def words_of(text: str) -> list[bytes]:
    """Lower-case words in UTF-8, cut at ASCII characters other than letters."""
    return text.lower().encode().translate(_APART).split()


def _grams(word: str, n: int) -> list[str]:
    marked = f" {word} " if n > 1 else word
    return [marked[i : i + n] for i in range(len(marked) - n + 1)]


def _logs(counts: np.ndarray) -> np.ndarray:
    smooth = counts + 0.1
    return np.log(smooth / smooth.sum(0)).astype(np.float32)


class LanguageModel:
    """Log frequencies of words and n-grams by language."""

    def __init__(self, counts: Iterable[tuple[str, str, int]]) -> None:
        counts = list(counts)
        self.languages = sorted({language for _, language, _ in counts})
        names = {word: at for at, word in enumerate(dict.fromkeys(word for word, _, _ in counts))}
        place = {language: at for at, language in enumerate(self.languages)}
        table = np.zeros((len(names), len(place)))
        for word, language, n in counts:
            table[names[word], place[language]] += n
        known = [(word, at) for word, at in names.items() if table[at].sum() > 1]
        table = table[[at for _, at in known]]
        self.words = {word: at for at, (word, _) in enumerate(known)}
        self.grams: dict[int, dict[str, int]] = {}
        tables, size = [_logs(table)], len(table)
        for n in range(1, LONGEST_GRAM + 1):
            found: dict[str, int] = {}
            pairs = [(found.setdefault(gram, len(found)), at) for at, (word, _) in enumerate(known) for gram in _grams(word, n)]
            sums = np.zeros((len(found), len(place)))
            if pairs:
                grams, words = np.array(pairs).T
                np.add.at(sums, grams, table[words])
            self.grams[n] = {gram: at + size for gram, at in found.items()}
            tables.append(_logs(sums))
            size += len(sums)
        # The last row stands for words of which nothing is known
        self.logs = np.concatenate([*tables, np.zeros((1, len(place)), np.float32)])
        self.clear()

    def clear(self) -> None:
        """Forget the scores of words met while predicting."""
        self.rows: dict[bytes, int] = {}
        self.scores = np.empty((0, len(self.languages)), np.float32)

    def evidence(self, word: str) -> list[int]:
        """Rows of ``logs`` whose mean scores a word: its own, or those of its longest known n-grams."""
        if (own := self.words.get(word)) is not None:
            return [own]
        for n in range(LONGEST_GRAM, 0, -1):
            table = self.grams[n]
            if found := [table[gram] for gram in _grams(word, n) if gram in table]:
                return found
        return [len(self.logs) - 1]

    def _score_words(self, words: list[str]) -> np.ndarray:
        found = [self.evidence(word) for word in words]
        sizes = np.array([len(f) for f in found])
        sums = np.add.reduceat(self.logs[np.concatenate(found)], sizes.cumsum() - sizes)
        return sums / sizes[:, None]

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not self.languages or not LETTER.search(text):
            return "und", 0.0
        words = words_of(text)
        if new := set(words).difference(self.rows):
            if len(self.rows) > REMEMBERED:
                self.clear()
                new = set(words)
            if len(self.rows) + len(new) > len(self.scores):
                room = np.empty((len(self.scores) // 2 + len(new) + 1000, len(self.languages)), np.float32)
                self.scores = np.concatenate([self.scores, room])
            start = len(self.rows)
            self.rows.update(zip(new, range(start, start + len(new))))
            self.scores[start : len(self.rows)] = self._score_words([word.decode() for word in new])
        total = self.scores[np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))].sum(0, dtype=np.float64)
        best = int(total.argmax())
        return self.languages[best], float(1 / np.exp(total - total[best]).sum())


def train_language_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from rows with a text and a language."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found: dict[str, Counter] = defaultdict(Counter)
            for language, text in zip(*(column.to_pylist() for column in batch.columns)):
                found[language].update(words_of(text))
            rows = [(word.decode(), language, n) for language, words in found.items() for word, n in words.items()]
            columns = list(zip(*rows)) or [()] * 3
            kinds = (pa.string(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["word", "lang", "n"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([])
    place = F.pmod(F.xxhash64("id"), F.lit(1_000_000))
    chosen = F.lit(False)
    for language, n in sizes.items():
        chosen = chosen | ((F.col("lang") == language) & (place < int(1_000_000 * min(1.0, DOCS_PER_LANGUAGE / n)) + 1))
    counts = rows.where(chosen).select("lang", "text").mapInArrow(count, "word string, lang string, n long")
    table = counts.groupBy("word", "lang").agg(F.sum("n").alias("n")).toArrow()
    return LanguageModel(sorted(zip(*(table[c].to_pylist() for c in ("word", "lang", "n")))))


def predict_language(text: Column, model: Broadcast) -> Column:
    """A struct of ``lang`` and ``score`` for each text, from a broadcast model."""

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.value.predict(t) for t in texts], columns=["lang", "score"])

    return predict(text)


def run_predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of them."""
    docs = documents(spark, data_dir)
    held_out = fold(F.col("doc_id"), 5) == 0
    model = spark.sparkContext.broadcast(train_language_model(docs.where(~held_out)))
    found = docs.select("doc_id", held_out.alias("held_out"), predict_language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
