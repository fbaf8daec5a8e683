"""Score the quality of texts by a sparse ensemble of readable rules.

Small decision trees are grown over a few statistics of a text. Every path from a root becomes a
rule, a conjunction such as "many symbols and few letters". A lasso logistic regression weighs the
rules and drops most of them. What remains is compiled into one Spark column expression, so scoring
runs without Python.

The model is fitted on at most about ``MOST_LABELLED`` labelled texts, chosen by a hash of the id.

Odd rows: null texts count as empty, and all shares of an empty text are 0. When the labels are
missing or all alike, or no labelled text exists, every text gets the good labels' share as score.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_insights.llm.tables import documents, ensure_checkpoint_dir, fold, unused
from retail_insights.sources.tables import read_table

MOST_LABELLED = 10_000
Rule = tuple[tuple[str, bool, float], ...]  # statistic, whether above, threshold


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a text by name."""
    text = F.coalesce(text, F.lit(""))

    def count(pattern: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))

    def share(part: Column, whole: Column) -> Column:
        return F.when(whole == 0, 0.0).otherwise(part / whole)

    length, words, lines = F.length(text), F.split(text, " "), F.split(text, "\n")
    letters = count(r"\p{L}+")
    return {
        "length": length.cast("double"),
        "upper_share": share(count(r"\p{Lu}+"), letters),
        "letter_share": share(letters, length),
        "symbol_share": share(count(r"[^\p{L}\p{N}\s.,;:'\"()-]+"), length),
        "word_length": share(length, F.size(words)),
        "distinct_words": share(F.size(F.array_distinct(words)), F.size(words)),
        "distinct_lines": share(F.size(F.array_distinct(lines)), F.size(lines)),
    }


def tree_rules(model, names: list[str]) -> list[Rule]:
    """The conditions on the way to each node of each tree, without repeats."""
    found: dict[Rule, None] = {}

    def walk(node, path: Rule) -> None:
        if path:
            found[tuple(sorted(path))] = None
        if node.subtreeDepth():
            split = node.split()
            name, threshold = names[split.featureIndex()], split.threshold()
            walk(node.leftChild(), (*path, (name, False, threshold)))
            walk(node.rightChild(), (*path, (name, True, threshold)))

    for tree in model.trees:
        walk(tree._java_obj.rootNode(), ())
    return list(found)


def holds(rule: Rule, columns: dict[str, Column]) -> Column:
    """A rule as a boolean expression."""
    tests = [columns[name] > limit if above else columns[name] <= limit for name, above, limit in rule]
    return reduce(lambda a, b: a & b, tests)


class QualityModel:
    """Weighted rules; a text's score is the logistic function of the bias and the rules that hold."""

    def __init__(self, bias: float, rules: dict[Rule, float]) -> None:
        self.bias, self.rules = bias, rules

    def score(self, columns: dict[str, Column]) -> Column:
        total = F.lit(self.bias)
        for rule, weight in self.rules.items():
            total = total + F.when(holds(rule, columns), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def train_quality(docs: DataFrame, labels: DataFrame, trees: int = 12, depth: int = 3, lasso: float = 0.002) -> QualityModel:
    """Learn from ``doc_id, text`` and ``doc_id, quality``, 1 marking good texts."""
    ensure_checkpoint_dir(docs.sparkSession)
    labels = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("double").alias("label"))
    good, known = labels.agg(F.sum("label"), F.count("*")).first()
    share = ((good or 0) + 0.5) / (known + 1)
    without_rules = QualityModel(math.log(share / (1 - share)), {})
    if not good or good == known:
        return without_rules
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * min(1.0, MOST_LABELLED / known))
    columns = text_statistics(F.col("text"))
    names = list(columns)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    # A small table that the fits below read many times
    rows = sample.select("label", *[c.alias(n) for n, c in columns.items()]).repartition(4).checkpoint()
    if rows.isEmpty():
        return without_rules
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(rows)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, minInstancesPerNode=5, seed=7).fit(vectors)
    rules = tree_rules(forest, names)
    if not rules:
        return without_rules
    held = [holds(rule, {n: F.col(n) for n in names}).cast("double").alias(f"rule{i}") for i, rule in enumerate(rules)]
    inputs = VectorAssembler(inputCols=[f"rule{i}" for i in range(len(rules))], outputCol="features")
    lines = inputs.transform(rows.select("label", *held)).select("label", "features").checkpoint()
    fit = LogisticRegression(regParam=lasso, elasticNetParam=1.0, maxIter=60, standardization=False).fit(lines)
    weights = zip(rules, fit.coefficients.toArray().tolist())
    return QualityModel(float(fit.intercept), {rule: weight for rule, weight in weights if abs(weight) > 1e-6})


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with a score from 0 to 1, in place of any column of that name; each statistic is computed once."""
    columns = text_statistics(F.col(text_col))
    held = unused(docs, "statistics")
    measured = docs.withColumn(held, F.struct(*[c.alias(n) for n, c in columns.items()]))
    return measured.withColumn(score_col, model.score({n: F.col(held).getField(n) for n in columns})).drop(held)


def run_score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of two thirds of them."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 3) == 1
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    scored = score_quality(docs, train_quality(docs.where(~held_out), labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
