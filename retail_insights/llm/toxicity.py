"""Score texts for toxicity, learned from confirmed toxic examples and unlabelled text.

Only some toxic texts are known, and the rest of the corpus is a mix. Non-negative
positive-unlabelled learning treats the unlabelled texts as negatives and takes away the part of
their risk that the toxic ones among them cause, by the class prior; where that estimate of the
negative risk would fall below zero, the step goes the other way, which keeps a flexible model from
fitting noise. The classifier is a sparse logistic model over the words of a text, in numpy.

It is fitted on a bounded number of toxic and of other texts, chosen by a hash of the id; both bounds are
parameters of ``train_toxicity``. Every text is scored whole.

Odd rows: null and empty texts have no words and get the score of the bias alone. Without any toxic
example, or without documents, every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_insights.llm.language_id import words_of
from retail_insights.llm.tables import documents, fold, slices
from retail_insights.sources.tables import read_table

LEAST_TEXTS = 5


def word_keys(text: str | None) -> list[int]:
    """Hashes of the distinct words of a text."""
    return list(map(xxhash.xxh3_64_intdigest, set(words_of(text or ""))))


class PuClassifier:
    """Logistic model over word hashes."""

    def __init__(self, weights: dict[int, float], bias: float) -> None:
        self.weights, self.bias = weights, bias

    def score(self, text: str | None) -> float:
        found = self.weights.keys() & word_keys(text)
        return float(1 / (1 + np.exp(-(self.bias + sum(self.weights[k] for k in sorted(found))))))


def fit_pu(
    positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, steps: int = 400, rate: float = 0.05, sparsity: float = 2e-4
) -> PuClassifier:
    """Minimise the non-negative risk over word sets; ``prior`` is the share of positives in the mix."""
    if not positive:
        return PuClassifier({}, -float("inf"))
    texts = [*positive, *unlabelled]
    words, columns, seen = np.unique(np.concatenate(texts), return_inverse=True, return_counts=True)
    rows = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    common = seen >= LEAST_TEXTS
    index = np.cumsum(common) - 1
    kept = common[columns]
    rows, columns, words = rows[kept], index[columns[kept]], words[common]
    is_positive = np.arange(len(texts)) < len(positive)
    share_p = is_positive / len(positive)
    share_u = ~is_positive / max(1, len(unlabelled))
    weights, bias = np.zeros(len(words)), 0.0
    mean, square = np.zeros(len(words) + 1), np.zeros(len(words) + 1)
    for step in range(1, steps + 1):
        margin = np.bincount(rows, weights[columns], len(texts)) + bias
        up = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))  # slope of the loss as a negative
        loss_as_negative = np.logaddexp(0, margin)
        negative_risk = share_u @ loss_as_negative - prior * (share_p @ loss_as_negative)
        of_negative = (share_u - prior * share_p) * up
        slope = of_negative - prior * share_p * (1 - up) if negative_risk >= 0 else -of_negative
        gradient = np.append(np.bincount(columns, slope[rows], len(words)), slope.sum())
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        move = rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-4)
        weights -= move[:-1]
        bias -= move[-1]
        shrink = rate * sparsity / (np.sqrt(square[:-1] / (1 - 0.99**step)) + 1e-4)
        weights = np.sign(weights) * np.maximum(np.abs(weights) - shrink, 0)
    used = np.flatnonzero(weights)
    return PuClassifier({int(words[i]): float(weights[i]) for i in used}, float(bias))


def train_toxicity(
    docs: DataFrame, labels: DataFrame, prior: float | None = None, most_positive: int = 2000, most_unlabelled: int = 8000
) -> PuClassifier:
    """Learn from ``doc_id, text`` and ``doc_id, toxic``, 1 marking confirmed examples.

    ``prior`` defaults to the share of toxic ones among the labelled rows. At most ``most_positive`` confirmed
    and about ``most_unlabelled`` other texts are learned from, since they are fitted in one process.
    """

    def keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [np.array(word_keys(t), np.uint64).view(np.int64) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(found, pa.list_(pa.int64()))], ["toxic", "words"])

    known, toxic = labels.where(F.col("toxic").isNotNull()).agg(F.count("*"), F.sum(F.col("toxic").cast("long"))).first()
    total = docs.count()
    if not toxic or not total:
        return fit_pu([], [], 0)
    confirmed = labels.where(F.col("toxic") == 1).select("doc_id").distinct()
    confirmed = confirmed.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_positive).withColumn("toxic", F.lit(True))
    # At most most_positive ids are sent to every task, so that no text is shuffled
    rows = docs.select("doc_id", "text").join(F.broadcast(confirmed), "doc_id", "left")
    other = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1_000_000)) < 1_000_000 * min(1.0, most_unlabelled / total)
    sample = rows.where(F.col("toxic") | other).select(F.coalesce("toxic", F.lit(False)).alias("toxic"), "text")
    table = sample.mapInArrow(keys, "toxic boolean, words array<bigint>").toArrow()
    sets = [(is_toxic, np.asarray(w.values).view(np.uint64)) for is_toxic, w in zip(table["toxic"].to_pylist(), table["words"])]
    groups = [sorted((w for t, w in sets if t == wanted), key=lambda w: w.tobytes()) for wanted in (True, False)]
    return fit_pu(*groups, toxic / known if prior is None else prior)


def toxicity_score(text: Column, model: Broadcast) -> Column:
    """Score from 0 to 1 of each text, from a broadcast model."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.value.score(t) for t in texts], dtype=float)

    return score(text)


def run_score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them."""
    docs = documents(spark, data_dir)
    held_out = fold(F.col("doc_id"), 5) == 0
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    model = spark.sparkContext.broadcast(train_toxicity(docs.where(~held_out), labels))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
