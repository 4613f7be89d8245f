"""Groups of linked rows, found with joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plancast.llm.tables import saved


def components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from every linked id.

    ``links`` has two columns of ids; direction, repeats and self links don't
    matter.  Returns ``id, component_id`` for each id that has a link; an empty
    table gives an empty result.  Every pass points each id and its larger
    neighbours at the smallest neighbour, then joins the smaller neighbours to
    it, so chains shorten by half and the passes grow with the logarithm of the
    longest chain.  A hub's links are aggregated before they are shuffled.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    links = saved(links.where("u <> v").distinct(), "links")
    before = None
    while True:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        large = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        large = large.where("u <> v").distinct()
        low = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        small = small.union(low).where("u <> v").distinct()
        links = saved(small, "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("u").alias("id"), F.col("v").alias("component_id")).union(
                links.select(F.col("v").alias("id"), F.col("v").alias("component_id")).distinct()
            )
        before = now
