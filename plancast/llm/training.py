"""Labelled rows for fitting a classifier on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_column: str) -> Column:
    """True for the fifth of all ids that no model learns from."""
    return F.crc32(F.col(id_column).cast("string")) % 5 == 0


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label: str, id_column: str, text_column: str, rows: int
) -> DataFrame:
    """``text, label`` of at most ``rows`` labelled documents outside the held-out fifth.

    A hash of the id picks them, so the same rows are taken in every run.  The
    chosen ids are few by this bound and are broadcast to the documents.  Rows with
    a null id, text or label are passed over.
    """
    known = labels.select(F.col(id_column).alias("id"), F.col(label).alias("label")).dropna()
    chosen = known.where(~held_out("id")).orderBy(F.xxhash64("id"), "label").limit(rows)
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).dropna()
    return texts.join(F.broadcast(chosen), "id").select("text", "label")
