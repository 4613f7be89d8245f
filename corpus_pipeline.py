"""Clean a corpus for training: a sequence of stages, each written before the next.

``run(spark, folder)`` takes the folder's ``documents`` through all stages and returns
the tokenised corpus.  A stage is a function of the session, the documents that the
stage before it kept, and the folder with the other tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plancast.llm import bpe, contamination, jaccard, secrets, toxicity
from plancast.llm.tables import saved


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language isn't toxic.

    The model learns from the labelled documents of the whole corpus.
    """
    model = toxicity.train(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return toxicity.without_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, the first by id, of each group of near copies."""
    return jaccard.without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return contamination.without_leaks(docs, _table(spark, folder, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with credentials replaced by a mark and ``n_chars`` adjusted."""
    found = secrets.with_secrets(docs, secrets.random_limits(docs))
    clean = found.withColumn("clean", secrets.redacted(F.col("text"), F.col("secrets")))
    changed = F.size("secrets") > 0
    return clean.withColumns({
        "n_chars": F.when(changed, F.length("clean").cast("long")).otherwise(F.col("n_chars")),
        "text": F.col("clean"),
    }).select(docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text again."""
    both_ways = bpe.round_trip(spark, bpe.read_ranks())
    tokens = docs.select("doc_id", "lang", "source", "text", both_ways("text").alias("t"))
    whole = F.col("t.decoded") == F.coalesce("text", F.lit(""))
    return tokens.select(
        "doc_id", "lang", "source", F.col("t.ids").alias("tokens"), F.size("t.ids").alias("n_tokens"), whole.alias("round_trip")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("tokens", tokenise),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = _table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
