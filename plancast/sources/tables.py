"""The five raw inputs as lazily read DataFrames."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

RAW_TABLE_NAMES = ("plan_digest", "plan_clusters", "plan_sales", "forecast", "store_sales")


@dataclass(frozen=True)
class RawTables:
    """Raw plan exports, forecast and actual sales, as they arrive."""

    plan_digest: DataFrame
    plan_clusters: DataFrame
    plan_sales: DataFrame
    forecast: DataFrame
    store_sales: DataFrame

    def items(self):
        return [(name, getattr(self, name)) for name in RAW_TABLE_NAMES]

    def with_tables(self, **frames: DataFrame) -> "RawTables":
        return replace(self, **frames)


def read_raw_tables(spark: SparkSession, folder: str, fmt: str = "parquet") -> RawTables:
    """Read ``<folder>/<table>.<fmt>`` for each raw table (nothing is scanned yet)."""
    folder = folder.rstrip("/")
    frames = {
        name: spark.read.format(fmt).load(f"{folder}/{name}.{fmt}") for name in RAW_TABLE_NAMES
    }
    return RawTables(**frames)
