"""Regroups stores by what they sell, starting from the clusters that planners gave them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plancast.config import ensure_checkpoint_dir
from plancast.plans.reports import current_plans
from plancast.sources.tables import RawTables

#: Distances that differ by no more than this are equal.
SAME = 1e-12
#: An item number beyond all real ones.  Every store has it with share 1, and a group's value
#: for it is such that products over all items rank groups by distance.
OFFSET = 1 << 40


def sales_mixes(store_sales: DataFrame) -> DataFrame:
    """The share of each item in a store's sales; items whose sales aren't above 0 are left out."""
    sold = store_sales.groupBy("store_id", F.col("item_id").cast("long").alias("item_id")).agg(F.sum("sales").alias("sold"))
    sold = sold.where("sold > 0")
    totals = sold.groupBy("store_id").agg(F.sum("sold").alias("total"))
    return sold.join(totals, "store_id").select("store_id", "item_id", (F.col("sold") / F.col("total")).alias("share"))


def planned_groups(raw: RawTables) -> DataFrame:
    """Each store's cluster under the current plan that starts last, of those that list it."""
    plans = current_plans(raw)
    starts = plans.exports.select("pid", "start_date")
    # The greatest start, then the greatest export id, then the smallest cluster.
    last = F.max(F.struct("start_date", "pid", (-F.col("cluster_id").cast("long")).alias("rank")))
    listed = plans.clusters.select("pid", "store_id", "cluster_id").join(starts, "pid")
    return listed.groupBy("store_id").agg((-last["rank"]).cast("int").alias("cluster_id"))


def _centres(mixes: DataFrame, groups: DataFrame) -> DataFrame:
    """The average mix of each group's stores, and its value for the extra item."""
    sizes = groups.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("stores"))
    sums = mixes.where(F.col("item_id") != OFFSET).join(groups, "store_id").groupBy("cluster_id", "item_id").agg(F.sum("share").alias("share"))
    centres = sums.join(sizes, "cluster_id").select("cluster_id", "item_id", (F.col("share") / F.col("stores")).alias("value"))
    lengths = centres.groupBy("cluster_id").agg((F.sum(F.col("value") * F.col("value")) / -2).alias("value"))
    return centres.unionByName(lengths.withColumn("item_id", F.lit(OFFSET)))


def _nearest(mixes: DataFrame, groups: DataFrame) -> DataFrame:
    """The group that each store moves to, beside the one it is in."""
    # |x - c|^2 is |x|^2 - 2 (xc - |c|^2 / 2), and |x|^2 is the same for all groups.
    products = mixes.join(_centres(mixes, groups), "item_id").groupBy("store_id", "cluster_id")
    distances = products.agg((-2 * F.sum(F.col("share") * F.col("value"))).alias("distance"))
    each = distances.groupBy("store_id").agg(F.min("distance").alias("least"), F.collect_list(F.struct("cluster_id", "distance")).alias("all"))
    tied = F.transform(F.filter("all", lambda x: x["distance"] <= F.col("least") + SAME), lambda x: x["cluster_id"])
    each = each.select("store_id", tied.alias("tied")).join(groups.withColumnRenamed("cluster_id", "own"), "store_id")
    moved = F.when(F.array_contains("tied", F.col("own")), F.col("own")).otherwise(F.array_min("tied"))
    return each.select("store_id", "own", moved.alias("cluster_id"))


def recluster_stores(raw: RawTables, rounds: int = 30) -> DataFrame:
    """Each store's planned cluster and the one whose stores sell most alike.

    In each round, all stores move together to the group with the nearest average mix; a
    store stays if its own is as near as any, else the smallest number among equals wins.
    It ends when no store moves, or after ``rounds``.  Stores without sales or without a
    cluster are left out.
    """
    ensure_checkpoint_dir(raw.plan_digest.sparkSession)
    mixes = sales_mixes(raw.store_sales).join(planned_groups(raw), "store_id").checkpoint()
    first = mixes.groupBy("store_id").agg(F.first("cluster_id").alias("cluster_id")).checkpoint()
    extra = first.select("store_id", F.lit(OFFSET).alias("item_id"), F.lit(1.0).alias("share"))
    mixes = mixes.select("store_id", "item_id", "share").unionByName(extra)
    groups = first
    for _ in range(rounds):
        # Each round starts from a written table, so a lost executor costs one round at most.
        found = _nearest(mixes, groups).checkpoint()
        groups = found.select("store_id", "cluster_id")
        if found.where("cluster_id != own").isEmpty():
            break
    return first.withColumnRenamed("cluster_id", "from_cluster_id").join(groups.withColumnRenamed("cluster_id", "to_cluster_id"), "store_id")
