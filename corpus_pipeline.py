"""Turn raw documents into packed training sequences.

Each stage reads what the stage before wrote, so a lost executor costs at most one stage:

1. drop documents of low quality,
2. drop documents without a recognisable language and fill in missing languages,
3. remove lines that many documents repeat,
4. keep one document of each group of near copies, the one with the smallest id,
5. pack what is left into sequences of 2048 tokens.

Odd rows: a null text counts as empty; it has no language and leaves in the second stage, as does a
text without a letter. Rows without an id stay until they are packed. Extra columns are carried along.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_insights.llm.language_id import predict_language, train_language_model
from retail_insights.llm.line_dedup import drop_repeated_lines
from retail_insights.llm.ngram_join import near_duplicate_groups
from retail_insights.llm.packing import pack_documents
from retail_insights.llm.quality_rules import score_quality, train_quality
from retail_insights.llm.tables import documents, ensure_checkpoint_dir, unused
from retail_insights.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    model = train_quality(docs, read_table(spark, data_dir, "labels"))
    score = unused(docs, "quality")
    return score_quality(docs, model, score_col=score).where(F.col(score) >= 0.5).drop(score)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """A language that a document already has stays; a predicted one only fills a gap.

    Where no document tells its language there is nothing to predict from: every text with a letter
    stays, without a language.
    """
    learned = train_language_model(docs)
    if not learned.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    model = spark.sparkContext.broadcast(learned)
    found = unused(docs, "found")
    tagged = docs.withColumn(found, predict_language(F.col("text"), model)).where(F.col(found)["lang"] != "und")
    return tagged.withColumn("lang", F.coalesce("lang", F.col(found)["lang"])).drop(found)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    copies = near_duplicate_groups(docs).where("doc <> component_id").select(F.col("doc").alias("doc_id"))
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("language ID", keep_known_languages),
    ("line dedup", remove_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("best-fit packing", pack_into_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; intermediate tables go to the checkpoint folder."""
    ensure_checkpoint_dir(spark)
    folder = f"{spark.sparkContext.getCheckpointDir()}/corpus-{uuid.uuid4()}"
    docs = documents(spark, data_dir)
    for number, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return STAGES[-1][1](spark, docs, data_dir)
