"""Join of documents whose word shingles overlap, and the groups they form.

A document's set holds its distinct five-word shingles.  Two documents link when
their sets' Jaccard similarity reaches the threshold.  Equal sets are reduced to
one, then every set is dealt to tiles: a tile holds sets of one size band that
agree on a few minimum hashes.  Within a tile the bits of two hashed bitmaps bound
the overlap from above; only pairs within the bound are intersected exactly.

The first round compares each set with one leader of its tiles, which joins large
groups of near copies by one link for each member.  The second round compares
what still lies in different groups, pair by pair, so no link that could join two
groups is left out.  Two sets right at a similarity of 0.75 share none of the 48
tiles with a probability of about one in a hundred million, and less above it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plancast.llm.components import components
from plancast.llm.tables import saved
from plancast.llm.text import mix, pieces, prefix_hash, span_hash, word_spans

WORDS = 5
PERCENT = 75
TILES, ROWS = 48, 4
BITMAP_WORDS = 8
#: Each band holds sets of up to so many times its smallest size.
BAND = 4.0

_rng = np.random.default_rng(7)
_FACTORS = _rng.integers(1, 1 << 32, (TILES * ROWS, 1), np.uint32) | np.uint32(1)
_SHIFTS = _rng.integers(0, 1 << 32, (TILES * ROWS, 1), np.uint32)
_PLACES = np.array([pow(0x9E3779B97F4A7C15, k, 1 << 64) for k in range(1, 65)], np.uint64)


def shingle_sets(column: pa.Array, words: int = WORDS) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of every row; a shorter text is one shingle."""
    for _, data, offsets in pieces(column):
        starts, ends, first = word_spans(data, offsets)
        hashes = span_hash(prefix_hash(data), starts, ends)
        n = max(0, len(hashes) - words + 1)
        shingles = np.zeros(n, np.uint64)
        for k in range(words):
            shingles += hashes[k : k + n] * _PLACES[k]
        shingles = mix(shingles)
        for lo, hi in zip(first[:-1].tolist(), first[1:].tolist()):
            if hi - lo >= words:
                yield np.unique(shingles[lo : hi - words + 1])
            elif hi > lo:
                few = hashes[lo:hi]
                yield mix(np.array([(few * _PLACES[: hi - lo]).sum() + np.uint64(hi - lo)], np.uint64))
            else:
                yield np.zeros(0, np.uint64)


def _tiles(shingles: np.ndarray) -> np.ndarray:
    low = np.full(TILES * ROWS, 0xFFFFFFFF, np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(values), 2048):
        np.minimum(low, (_FACTORS * values[at : at + 2048] + _SHIFTS).min(axis=1), out=low)
    rows = low.reshape(TILES, ROWS).astype(np.uint64)
    return mix((rows * _PLACES[:ROWS]).sum(axis=1) + np.arange(TILES, dtype=np.uint64))


def _bitmap(shingles: np.ndarray) -> np.ndarray:
    bits = np.zeros(BITMAP_WORDS * 64, np.uint8)
    bits[(shingles & np.uint64(BITMAP_WORDS * 64 - 1)).astype(np.int64)] = 1
    return np.packbits(bits).view(np.int64)


def _lists(rows: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, rows)])
    flat = np.concatenate(rows) if rows else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat.view(np.int64)))


def _digest(shingles: np.ndarray) -> str:
    """128 bits that stand for a whole set."""
    return "%016x%016x" % (int(shingles.sum(dtype=np.uint64)), int(mix(shingles ^ _PLACES[0]).sum(dtype=np.uint64)))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, bitmaps, tiles = [], [], [], []
        for shingles in shingle_sets(batch.column(1)):
            full = len(shingles) > 0
            sizes.append(len(shingles))
            digests.append(_digest(shingles))
            bitmaps.append(_bitmap(shingles))
            tiles.append(_tiles(shingles).view(np.int64) if full else np.zeros(0, np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(2), pa.array(sizes, pa.int64()), pa.array(digests, pa.string()), _lists(bitmaps), _lists(tiles)],
            ["id", "version", "n", "digest", "bits", "tiles"],
        )


def _linked(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(shingle_sets(batch.column(2)), shingle_sets(batch.column(3))):
                common = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _bounded(percent: int, n_a: str, bits_a: str, n_b: str, bits_b: str) -> Column:
    """Whether the overlap can reach the threshold: a bit that only one bitmap has
    stands for at least one shingle that only this set has."""
    only = lambda x, y: F.aggregate(
        F.zip_with(x, y, lambda p, q: F.bit_count(p.bitwiseAND(F.bitwise_not(q)))), F.lit(0), lambda s, v: s + v
    )
    most = F.least(F.col(n_a) - only(F.col(bits_a), F.col(bits_b)), F.col(n_b) - only(F.col(bits_b), F.col(bits_a)))
    return (100 + percent) * most >= percent * (F.col(n_a) + F.col(n_b))


def _side(sets: DataFrame, side: str, *columns: str) -> DataFrame:
    return sets.select(F.col("id").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in columns))


def _exact(pairs: DataFrame, sets: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sorted shingle arrays intersect far enough."""
    pairs = saved(pairs, "pairs")
    needed = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct().join(sets.select("id", "version"), "id")
    held = saved(texts.join(needed, ["id", "version"], "left_semi").select("id", "text"), "texts")
    pairs = pairs.join(_side(held, "a", "text"), "a").join(_side(held, "b", "text"), "b")
    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(_linked(percent), "a long, b long")


def similar_groups(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = PERCENT
) -> DataFrame:
    """Shingle count and group of every document.

    Returns ``<id>, n_shingles, component_id`` with one row per input row; the
    component is the smallest id reachable by links.  A null or blank text has an
    empty set and stays alone.  Rows that repeat an id count as one document with
    the text of the smallest hash for its links; rows without an id get no
    component.  Other columns are not read.
    """
    texts = documents.select(
        F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"), F.xxhash64(text_column).alias("version")
    )
    described = saved(
        texts.mapInArrow(_describe, "id long, version long, n long, digest string, bits array<long>, tiles array<long>"), "sets"
    )
    texts = texts.where("id is not null")
    filled = described.where("n > 0 and id is not null")
    first = filled.groupBy("id").agg(F.min(F.struct("version", "digest")).alias("first")).select("id", "first.*")
    same = first.groupBy("digest").agg(F.min("id").alias("same_as"))
    copies = saved(first.join(same, "digest"), "copies")
    kept = copies.where("id = same_as").select("id", "version")

    # Tiles that more than one set falls into; most sets share none.
    dealt = filled.join(kept, ["id", "version"], "left_semi").select("id", F.explode("tiles").alias("tile"))
    dealt = dealt.where("tile is not null").repartition("tile")
    leaders = dealt.groupBy("tile").agg(F.min("id").alias("leader"), F.max("id").alias("last"))
    shared = saved(dealt.join(leaders.where("leader < last").select("tile", "leader"), "tile"), "tiles")
    ids = shared.select("id").distinct()
    sets = filled.join(kept.join(ids, "id", "left_semi"), ["id", "version"], "left_semi").dropDuplicates(["id"])
    # The smallest set that can link may lie in the band below.
    bands = [F.floor(F.log(BAND, size)) for size in (F.col("n"), F.col("n") * (0.99 * percent / 100))]
    sets = saved(sets.withColumns({"band": bands[0], "bands": F.array_distinct(F.array(*bands))}), "distinct-sets")

    # Each set against the leader that it shares most tiles with.
    votes = shared.where("id <> leader").groupBy("id", "leader").agg(F.count("*").alias("votes"))
    pairs = votes.groupBy(F.col("id").alias("a")).agg(F.max(F.struct("votes", -F.col("leader"))).alias("best"))
    pairs = pairs.select("a", (-F.col("best")["col2"]).alias("b"))
    pairs = pairs.join(_side(sets, "a", "n", "bits"), "a").join(_side(sets, "b", "n", "bits"), "b")
    pairs = pairs.where(_bounded(percent, "n_a", "bits_a", "n_b", "bits_b")).select("a", "b")
    links = saved(_exact(pairs, sets, texts, percent), "leader-links")
    groups = components(links)

    # Sets of different groups within one tile; a pair counts in the first tile it shares.
    parts = shared.join(groups, "id", "left").select("tile", "id", F.coalesce("component_id", "id").alias("part"))
    mixed = parts.groupBy("tile").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    parts = parts.join(mixed.select("tile"), "tile").join(sets.drop("digest", "version"), "id")
    # 32 bits of each tile are enough to tell whether two sets share an earlier one.
    parts = parts.withColumn("place", F.array_position("tiles", F.col("tile")).cast("int"))
    parts = saved(parts.withColumn("tiles", F.transform("tiles", lambda x: F.shiftright(x, 32).cast("int"))), "mixed-tiles")
    small = parts.select("tile", "band", "place", *(F.col(c).alias(f"{c}_a") for c in ("id", "part", "n", "bits", "tiles")))
    large = parts.select(
        "tile", F.explode("bands").alias("band"),
        *(F.col(c).alias(f"{c}_b") for c in ("id", "part", "n", "bits", "tiles")),
    )
    earlier = F.zip_with(
        F.slice("tiles_a", F.lit(1), F.col("place") - 1), F.slice("tiles_b", F.lit(1), F.col("place") - 1), lambda x, y: x == y
    )
    pairs = small.join(
        large,
        (small.tile == large.tile)
        & (small.band == large.band)
        & F.expr(f"part_a <> part_b and 100 * n_a >= {percent} * n_b and (n_a < n_b or n_a = n_b and id_a < id_b)")
        & _bounded(percent, "n_a", "bits_a", "n_b", "bits_b")
        & ~F.exists(earlier, lambda same: same),
    ).select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))
    links = links.union(_exact(pairs, sets, texts, percent))
    groups = components(links.union(copies.select("id", "same_as")))

    return (
        described.select("id", "n")
        .join(groups, "id", "left")
        .select(
            F.col("id").alias(id_column),
            F.col("n").alias("n_shingles"),
            F.coalesce("component_id", "id").alias("component_id"),
        )
    )


def without_near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents that are first in their group, with all their columns.

    Rows without an id stay.  Every distinct text of a repeated id is a document of its
    own; of rows that repeat both, one stays.
    """
    id_, version = F.col(id_column), F.xxhash64(text_column)
    known = documents.where(id_.isNotNull())
    repeated = known.groupBy(id_column).agg(F.count("*").alias("rows"), F.min(version).alias("_first")).where("rows > 1")
    repeated = saved(repeated.select(id_column, "_first"), "repeated-ids")
    # The first text keeps the id; the others get numbers above usual ids.
    other = F.lit(1 << 62) + F.pmod(F.xxhash64(id_column, text_column), F.lit(1 << 62))
    number = F.when(version == F.col("_first"), id_.cast("long")).otherwise(other)
    again = known.join(repeated, id_column).withColumn("_number", number).drop("_first")
    once = known.join(repeated, id_column, "left_anti")
    texts = once.select(id_.cast("long").alias("_number"), text_column).union(again.select("_number", text_column))
    groups = similar_groups(texts, "_number", text_column)
    kept = saved(groups.where("_number = component_id").select("_number").distinct(), "kept")
    once = once.join(kept, id_.cast("long") == kept["_number"], "left_semi")
    again = again.join(kept, "_number", "left_semi").dropDuplicates(["_number"])
    return once.unionByName(again.drop("_number")).unionByName(documents.where(id_.isNull()))
