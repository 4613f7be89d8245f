"""Relational databases through Spark's JDBC source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def jdbc_append(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict | None = None,
    batchsize: int = 10_000,
    num_partitions: int | None = None,
) -> None:
    """Append ``df`` to ``table`` by column name, in batched inserts.

    ``num_partitions`` caps the concurrent connections (Spark coalesces to
    it); each partition commits on its own.
    """
    opts = {"batchsize": str(batchsize), **(properties or {})}
    if num_partitions:
        opts["numPartitions"] = str(num_partitions)
    df.write.mode("append").options(**opts).jdbc(url, table)


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str | None = None,
    query: str | None = None,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """A table (``table``) or a query result (``query``) as a DataFrame with
    lower-case column names.  With ``partition_column`` and bounds a table is
    read in ``num_partitions`` parallel ranges."""
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    reader = spark.read.format("jdbc").option("url", url).options(**(properties or {}))
    if query is not None:
        reader = reader.option("query", query)
    else:
        reader = reader.option("dbtable", table)
        if partition_column:
            reader = reader.options(
                partitionColumn=partition_column,
                lowerBound=str(lower_bound),
                upperBound=str(upper_bound),
                numPartitions=str(num_partitions or 8),
            )
    df = reader.load()
    return df.select(*[F.col(f"`{c}`").alias(c.lower()) for c in df.columns])
