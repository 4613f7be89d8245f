"""The corpus operators applied to a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plancast.llm import (
    alignment, bpe, chunks, contamination, jaccard, licences, neighbours, quality, secrets, suffixes, toxicity, vectors,
)
from plancast.llm.training import held_out


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose five-word shingles overlap by three quarters."""
    return jaccard.similar_groups(_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of good quality for every document, learned from the labelled ones."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    scored = quality.quality_score(documents.select("doc_id", "text"), *quality.train(documents, labels))
    return scored.select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of toxic language for every document."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = toxicity.train(documents, labels)
    return toxicity.severity(documents.select("doc_id", "text"), model).drop("text")


def byte_pair_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text decoded from them."""
    both_ways = bpe.round_trip(spark, bpe.read_ranks())
    tokens = _table(spark, folder, "documents").select("doc_id", both_ways("text").alias("t")).select("doc_id", "t.*")
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(bpe.digits(F.col("ids")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts by kind, and where they stand."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    found = secrets.with_secrets(documents, secrets.random_limits(documents))
    number = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        number(0).alias("n_assign"),
        number(1).alias("n_access"),
        number(2).alias("n_hex"),
        F.sha2(secrets.listed(F.filter("secrets", lambda x: x["kind"] < 3)), 256).alias("base_sha256"),
        secrets.listed(F.col("secrets")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that stand in documents, with the place and the words that match."""
    return contamination.contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of every document: counts, places and labels."""
    found = licences.with_licences(_table(spark, folder, "documents"))
    short = F.filter("notices", lambda x: x["template"] < licences.SHORT)
    return found.select(
        "doc_id",
        "n_words",
        F.size(short).cast("long").alias("n_base"),
        F.array_min(short["word"]).alias("first_word"),
        F.array_max(short["word"]).alias("last_word"),
        licences.labels(short).alias("base_labels"),
        licences.labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(F.col("notices")["share"]), F.lit(0.0)).alias("score"),
    )


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-identical vectors of equal label."""
    return vectors.near_identical(_table(spark, folder, "embeddings"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that stand in an earlier document too."""
    return chunks.repeated_passages(_table(spark, folder, "documents"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without strings of 50 bytes that an earlier one holds."""
    found = suffixes.without_repeats(_table(spark, folder, "documents"))
    return found.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth one."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary correspond in every document."""
    return alignment.alignment_report(_table(spark, folder, "documents"))
