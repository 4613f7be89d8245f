"""Approximate nearest neighbours by counting collisions on random projections.

Vectors are dealt to blocks, and each block keeps its vectors in the order of every random
projection.  A query opens a window around its own projection in each of these orders.  A
vector as close as the window's radius lies in any one window with a known probability, so
one that lies in enough of them is compared exactly.  The windows widen until the radius
reaches the distance of the farthest neighbour kept: a vector closer than that is missed with
a probability of at most ``MISSED``.  Near neighbours need narrow windows; where all vectors
are far from each other, most of a block must be looked at.
"""

from __future__ import annotations

from functools import lru_cache
from math import comb, erf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Projections, a window's half width at radius 1, and the chance to miss a neighbour.
PROJECTIONS, WIDTH, MISSED = 64, 1.2, 0.05
#: The first radius, and the most by which a radius grows.
FIRST_RADIUS, GROWTH = 0.1, 1.5
#: Vectors and queries that one task compares.
BLOCK_ROWS, BLOCK_QUERIES = 1 << 14, 1 << 15
#: Queries searched together within a task.
STEP = 256


@lru_cache
def needed_collisions(projections: int = PROJECTIONS, width: float = WIDTH, missed: float = MISSED) -> int:
    """The most collisions that a vector at the radius reaches with probability ``1 - missed``.

    The difference of two vectors' projections is normal, with their distance as deviation.
    """
    one = erf(width / sqrt(2))
    below, needed = 0.0, 0
    while needed < projections:
        below += comb(projections, needed) * one**needed * (1 - one) ** (projections - needed)
        if below > missed:
            break
        needed += 1
    return needed


class Collisions:
    """The vectors of a block, sorted by each projection."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.lengths = np.sqrt((vectors * vectors).sum(axis=1))
        self.lines = np.random.default_rng(vectors.shape[1]).standard_normal((vectors.shape[1], PROJECTIONS))
        places = (vectors / self.lengths[:, None]) @ self.lines
        self.order = np.ascontiguousarray(np.argsort(places, axis=0).T.astype(np.int32))
        self.sorted = np.take_along_axis(np.ascontiguousarray(places.T), self.order, axis=1)

    def _borders(self, at: np.ndarray, side: str) -> np.ndarray:
        return np.stack([np.searchsorted(line, x, side) for line, x in zip(self.sorted, at.T)], axis=1)

    def nearest(self, ids: np.ndarray, queries: np.ndarray, wanted: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and cosines of the ``wanted`` nearest vectors found for each query, in no order."""
        rows, needed = len(self.ids), needed_collisions()
        lengths = np.sqrt((queries * queries).sum(axis=1))
        at = (queries / lengths[:, None]) @ self.lines
        radius = np.full(len(ids), FIRST_RADIUS)
        collisions, compared = np.zeros((len(ids), rows), np.uint8), np.zeros((len(ids), rows), bool)
        found = [(np.zeros(0, np.int64), np.zeros(0))] * len(ids)
        low = high = self._borders(at, "left")
        active = np.arange(len(ids))
        while len(active):
            reach = WIDTH * radius[active, None]
            lower, higher = self._borders(at[active] - reach, "left"), self._borders(at[active] + reach, "right")
            going = np.ones(len(active), bool)
            for k, query in enumerate(active.tolist()):
                edges = zip(self.order, lower[k].tolist(), low[k].tolist(), high[k].tolist(), higher[k].tolist())
                entered = np.concatenate([part for line, a, b, c, d in edges for part in (line[a:b], line[c:d])])
                collisions[query] += np.bincount(entered, minlength=rows).astype(np.uint8)
                new = np.flatnonzero((collisions[query] >= needed) & ~compared[query])
                compared[query, new] = True
                new = new[self.ids[new] != ids[query]]
                # Row by row, so that equal vectors have equal scores.
                score = (self.vectors[new] * queries[query]).sum(axis=1) / (self.lengths[new] * lengths[query])
                places, scores = np.concatenate([found[query][0], new]), np.concatenate([found[query][1], score])
                if len(places) > wanted:
                    best = self._best(places, scores, wanted)
                    places, scores = places[best], scores[best]
                found[query] = places, scores
                farthest = sqrt(max(0.0, 2 - 2 * scores.min())) if len(scores) == wanted else np.inf
                if farthest <= radius[query] or (lower[k].max() == 0 and higher[k].min() == rows):
                    going[k] = False
                radius[query] = min(radius[query] * GROWTH, farthest)
            low, high, active = lower[going], higher[going], active[going]
        return [(self.ids[places], scores) for places, scores in found]

    def _best(self, places: np.ndarray, scores: np.ndarray, wanted: int) -> np.ndarray:
        """Positions of the highest scores; of equal ones, those with the smallest ids."""
        least = np.partition(scores, len(scores) - wanted)[len(scores) - wanted]
        close = np.flatnonzero(scores >= least)
        return close[np.lexsort([self.ids[places[close]], -scores[close]])[:wanted]]


def _usable(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids in order with their vectors, of those that have a direction; one for each id."""
    if not len(table):
        return np.zeros(0, np.int64), np.zeros((0, 1))
    flat = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    ids, vectors = table["id"].to_numpy(), flat.reshape(len(table), -1).astype(np.float64)
    most = np.abs(vectors).max(axis=1)
    usable = np.isfinite(vectors).all(axis=1) & (most > 0)
    ids, vectors = ids[usable], vectors[usable]
    # By a power of two, which keeps all digits: squares can neither overflow nor vanish.
    vectors = np.ldexp(vectors, -np.frexp(most[usable])[1][:, None])
    order = np.lexsort([*vectors.T[::-1], ids])
    ids, vectors = ids[order], vectors[order]
    first = np.diff(ids, prepend=ids[:1] - 1) != 0
    return ids[first], vectors[first]


def nearest(
    vectors: DataFrame, queries: DataFrame, wanted: int = 5, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """The ``wanted`` vectors of largest cosine for every query.

    Returns ``query_id, rank, <id>, score``, nearest first and ties by id; fewer rows only
    where there are fewer vectors.  A vector with the query's id is not its neighbour.  Null
    and zero vectors, vectors with null or non-finite parts and rows without an id take no
    part; vectors compare only with those of their dimension.  Rows that repeat an id are one
    vector: the first by value.  Scores are exact; a true neighbour is missed with a chance of
    up to ``MISSED``.

    Every vector meets every query once, in tasks of bounded size.
    """
    def rows(source: DataFrame) -> DataFrame:
        found = source.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
        found = found.where(F.col("id").isNotNull() & (F.size("vector") > 0) & ~F.exists("vector", lambda x: x.isNull()))
        return found.withColumn("width", F.size("vector"))

    held, asked = rows(vectors), rows(queries)
    blocks, query_blocks = held.count() // BLOCK_ROWS + 1, asked.count() // BLOCK_QUERIES + 1
    own = lambda count: F.pmod(F.xxhash64("id"), F.lit(count))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))
    held = held.withColumn("block", own(blocks)).withColumn("query_block", every(query_blocks))
    asked = asked.withColumn("query_block", own(query_blocks)).withColumn("block", every(blocks))

    def search(key: tuple, block: pa.Table, queries: pa.Table) -> pa.Table:
        out: tuple[list, list, list] = ([], [], [])
        ids, vectors = _usable(block)
        query_ids, asked = _usable(queries)
        if len(ids) and len(query_ids):
            index = Collisions(ids, vectors)
            for k in range(0, len(query_ids), STEP):
                step = query_ids[k : k + STEP]
                for query, (near, scores) in zip(step, index.nearest(step, asked[k : k + STEP], wanted)):
                    for column, values in zip(out, (np.full(len(near), query), near, scores)):
                        column.append(values)
        columns = [np.concatenate([np.zeros(0, t), *x]) for x, t in zip(out, (np.int64, np.int64, np.float64))]
        return pa.table(columns, ["query_id", "id", "score"])

    keys = ["width", "block", "query_block"]
    found = held.groupBy(keys).cogroup(asked.groupBy(keys)).applyInArrow(search, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    found = found.withColumn("rank", rank).where(F.col("rank") <= wanted)
    return found.select("query_id", "rank", F.col("id").alias(id_column), "score")
