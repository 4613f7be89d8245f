"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from plancast.config import fresh_work_dir


def saved(df: DataFrame, label: str, **options: str) -> DataFrame:
    """Write ``df`` once to the shared folder, with Parquet's ``options``, and read it back.

    Later steps reread the finished table, so neither a lost executor nor a
    second use of the result repeats the work before it.
    """
    path = fresh_work_dir(df.sparkSession, label)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
