"""Plan versions: keep each plan's newest export and the rows that belong to it."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def newest_first() -> list[Column]:
    """Export order, newest first: timestamp text descending with NULL oldest,
    then the larger pid first so equal timestamps resolve the same way on every run."""
    return [F.col("timestamp").desc_nulls_last(), F.col("pid").desc()]


def latest_version(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """The first row of each ``keys`` group under ``order_by``.

    A top-1 filter over ``row_number`` lets Spark cut each group before the
    shuffle (WindowGroupLimit), so only group winners are exchanged.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def version_ranks(digest: DataFrame) -> DataFrame:
    """Every digest row with ``version``: 1 for the newest export of its plan, 2 for the one it replaced, ..."""
    w = Window.partitionBy("plan_descr").orderBy(*newest_first())
    return digest.withColumn("version", F.row_number().over(w))


def plan_number() -> Column:
    """A number for each ``plan_descr`` of a digest (NULL has one too).  Where plan rows are
    grouped by plan, it takes the place of the text, which would be kept with every group."""
    return F.dense_rank().over(Window.orderBy("plan_descr"))


def current_exports(digest: DataFrame) -> DataFrame:
    """Current exports: per exact ``plan_descr`` the digest row with the newest
    timestamp.  Case and trailing spaces make different plans; the five
    columns are returned unchanged."""
    return latest_version(digest, ["plan_descr"], newest_first())


def current_rows(df: DataFrame, current: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``pid`` is a current export (a semi-join; NULL pids drop).

    The current pids are a dimension (one per plan).
    """
    pids = current.select("pid")
    return df.join(pids, "pid", "left_semi")


@dataclass(frozen=True)
class CurrentExports:
    """The current exports of a digest: one row per plan.

    Joins against them carry no hint; Spark broadcasts them once it has measured
    their size and shuffles otherwise.
    """

    exports: DataFrame

    @property
    def pids(self) -> DataFrame:
        return self.exports.select("pid")

    def labels(self) -> DataFrame:
        return self.exports.select("pid", "plan_descr")

    def rows(self, df: DataFrame) -> DataFrame:
        """Rows of ``df`` belonging to a current export (NULL pids drop)."""
        return df.join(self.pids, "pid", "left_semi")


def resolve_current(digest: DataFrame) -> CurrentExports:
    """Current exports of ``digest`` (see ``current_exports``)."""
    return CurrentExports(current_exports(digest))
