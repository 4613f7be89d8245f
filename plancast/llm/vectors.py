"""Groups of near-identical vectors, by exact comparison within overlapping shards.

Vectors are dealt to shards around a bounded number of centres, each to several, so
that close vectors meet in at least one.  Centres keep a distance from each other: a
large group of near copies shares one instead of being spread over many.  Vectors within
half the link's angle of their centre all link with each other, so they are counted, not
compared; whatever else meets in a shard is compared pair by pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plancast.llm.components import components
from plancast.llm.tables import saved

SIMILARITY = 0.93
#: A centre for each so many vectors, up to the bound; every vector joins the nearest ones.
ROWS_PER_CENTRE, MOST_CENTRES, OVERLAP = 1_000, 4_096, 4
#: Larger shards are compared block by block.
BLOCK_ROWS = 1_024
#: Recall is measured on the ids divisible by this.
SAMPLED = 100


def _matrix(column: pa.ChunkedArray | pa.Array, rows: int) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def spaced(candidates: np.ndarray, closest: float, most: int) -> np.ndarray:
    """The first candidates, without those closer than ``closest`` to one before them."""
    kept = np.empty((min(most, len(candidates)), candidates.shape[1]))
    n = 0
    for vector in candidates:
        if n < len(kept) and not (kept[:n] @ vector >= closest).any():
            kept[n] = vector
            n += 1
    return kept[:n]


def _links(limit: float):
    def run(table: pa.Table) -> pa.Table:
        ids, blocks = table["id"].to_numpy(), table["block"].to_numpy()
        unit, near = _matrix(table["vector"], len(ids)), _matrix(table["centres"], len(ids))
        linked = unit @ unit.T >= limit
        np.fill_diagonal(linked, False)
        a, b = np.nonzero(linked)
        # Two vectors can share several shards, and two of one block several tasks: one counts.
        first = np.full(len(a), np.iinfo(np.int64).max)
        for centre in near.T:
            first = np.where((near[b] == centre[a][:, None]).any(axis=1), np.minimum(first, centre[a]), first)
        here = (first == table["centre"][0].as_py()) & (table["within"][0].as_py() | (blocks[a] != blocks[b]))
        root = np.argsort(np.argsort(ids))
        while len(a):
            lower = root.copy()
            np.minimum.at(lower, a, root[b])
            if (lower == root).all():
                break
            root = lower
        return pa.table({"id": ids, "n_links": np.bincount(a[here], minlength=len(ids)), "root": np.sort(ids)[root]})

    return run


def _unit_vectors(rows: DataFrame) -> DataFrame:
    """Id, label and vector of length 1 of every row that can link."""
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    usable = rows.dropna().where((length > 0) & (length < float("inf")))
    usable = usable.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    return saved(usable.select("id", "label", F.transform("vector", lambda x: x / length).alias("vector")), "unit-vectors")


def _rows(vectors: DataFrame, id_column: str, vector_column: str, label_column: str) -> DataFrame:
    return vectors.select(
        F.col(id_column).alias("id"), F.col(label_column).alias("label"), F.col(vector_column).cast("array<double>").alias("vector")
    )


def near_identical(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
    limit: float = SIMILARITY,
) -> DataFrame:
    """Links and group of every vector.

    Returns ``<id>, n_links, component_id, kept`` with one row per input row.  Vectors
    link when their labels are equal and their cosine in double precision reaches the
    limit.  Null and zero vectors, vectors with null or non-finite parts and rows without
    a label link with nothing.  Rows that repeat an id are one vector: the first by value.
    A link is missed only if its two vectors share no shard; ``recall`` measures how many are.
    """
    rows = _rows(vectors, id_column, vector_column, label_column)
    usable = _unit_vectors(rows)

    wanted = min(MOST_CENTRES, usable.count() // ROWS_PER_CENTRE + 1)
    chosen = usable.select(F.xxhash64("id").alias("order"), "vector").orderBy("order").limit(2 * wanted).toArrow()["vector"]
    widths: dict[int, list] = {}
    for vector in chosen:
        widths.setdefault(len(vector), []).append(vector.values.to_numpy())
    # Two vectors that link with a third are at least so close.
    angle = float(np.arccos(min(1.0, limit)))
    centres = {width: spaced(np.array(x), float(np.cos(min(np.pi, 2 * angle))), wanted) for width, x in widths.items()}
    # Within the core all link; what links with one of the core lies within its reach.
    core, reach = float(np.cos(angle / 2)) + 1e-9, float(np.cos(min(np.pi, 1.5 * angle))) - 1e-9

    @F.arrow_udf("struct<centres:array<long>,close:array<double>>")
    def nearest(vectors: pa.Array) -> pa.Array:
        out = []
        for vector in vectors:
            vector = vector.values.to_numpy()
            known = centres.get(len(vector))
            close = known @ vector if known is not None else np.zeros(1)
            best = np.argsort(-close)[:OVERLAP]
            best = np.full(len(best), best[0]) if close[best[0]] >= core else best
            out.append({"centres": best, "close": close[best]})
        return pa.array(out, pa.struct([("centres", pa.list_(pa.int64())), ("close", pa.list_(pa.float64()))]))

    shard = ["label", "width", "centre"]
    dealt = usable.withColumn("width", F.size("vector")).withColumn("near", nearest("vector"))
    dealt = saved(dealt.select("id", "label", "width", "vector", "near.*"), "centres")
    inner = dealt.where(F.col("close")[0] >= core).withColumn("centre", F.col("centres")[0]).drop("close")
    outer = dealt.where(F.col("close")[0] < core).withColumn("c", F.explode(F.arrays_zip("centres", "close")))
    outer = outer.select("id", "label", "width", "vector", "centres", F.col("c.centres").alias("centre"), (F.col("c.close") >= reach).alias("reaches"))

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(shard).agg(F.ceil(F.count("*") / BLOCK_ROWS).alias(name))

    block = lambda count: F.pmod(F.xxhash64("id"), count)
    each = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    columns = ["id", "vector", "centres", *shard, "within", "block", "low", "high"]
    # A task for each pair of blocks; a shard of one block is one task.
    pairs = outer.join(blocks(outer, "n"), shard).withColumn("block", block("n")).withColumn("other", each("n"))
    pairs = pairs.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    pairs = pairs.withColumn("within", F.col("low") == F.col("high")).select(columns)
    # The core against what lies around it: numbers below zero keep these tasks apart.
    around = outer.where("reaches")
    both = blocks(inner, "n_inner").join(blocks(around, "n_around"), shard)
    sides = [
        (inner, 0, block("n_inner"), each("n_around")),
        (around, 1, each("n_inner"), block("n_around")),
    ]
    for rows_, side, low, high in sides:
        met = rows_.join(both, shard).withColumn("low", low).withColumn("high", high)
        met = met.withColumns({"within": F.lit(False), "block": F.lit(side).cast("long"), "low": -1 - F.col("low")})
        pairs = pairs.union(met.select(columns))
    tasks = pairs.groupBy(*shard, "low", "high")
    found = tasks.applyInArrow(_links(limit), "id long, n_links long, root long")
    cores = inner.groupBy(shard).agg((F.count("*") - 1).alias("n_links"), F.min("id").alias("root"))
    found = saved(found.union(inner.select("id", *shard).join(cores, shard).select("id", "n_links", "root")), "vector-links")
    groups = components(found.select("id", "root"))
    counts = found.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    return (
        rows.select("id").join(counts, "id", "left").join(groups, "id", "left")
        .select(
            F.col("id").alias(id_column),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
            (F.coalesce("component_id", "id") == F.col("id")).alias("kept"),
        )
    )


def recall(
    vectors: DataFrame, found: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
    label_column: str = "label", limit: float = SIMILARITY,
) -> float:
    """Share of the links that ``found``, a result of ``near_identical``, holds.

    The ids divisible by ``SAMPLED`` are compared with all rows; they are held in memory.
    """
    usable = _unit_vectors(_rows(vectors, id_column, vector_column, label_column))
    sample: dict[tuple, tuple[list, list]] = {}
    for row in usable.where(F.col("id") % SAMPLED == 0).toArrow().to_pylist():
        ids, held = sample.setdefault((row["label"], len(row["vector"])), ([], []))
        ids.append(row["id"]), held.append(row["vector"])
    sample = {key: (np.array(ids), np.array(held)) for key, (ids, held) in sample.items()}

    def compared(batches):
        for batch in batches:
            rows: dict[tuple, list] = {}
            for label, vector in zip(batch.column("label").to_pylist(), batch.column("vector")):
                rows.setdefault((label, len(vector)), []).append(vector.values.to_numpy())
            for key in rows.keys() & sample.keys():
                ids, held = sample[key]
                links = (held @ np.array(rows[key]).T >= limit).sum(axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(links)], ["id", "n"])

    # Every vector links with itself here.
    exact = usable.mapInArrow(compared, "id long, n long").groupBy("id").agg((F.sum("n") - 1).alias("n"))
    ours = found.select(F.col(id_column).alias("id"), "n_links").dropDuplicates(["id"])
    total = exact.join(ours, "id").agg(F.sum("n_links"), F.sum("n")).first()
    return total[0] / total[1] if total[1] else 1.0
