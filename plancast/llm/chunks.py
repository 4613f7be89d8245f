"""Passages that repeat across documents, by content-defined chunks.

A gear hash rolls over the bytes of a text; where it hits a pattern, a chunk ends.  The
cuts depend on the last few bytes alone, so text inserted before a passage doesn't move
the cuts within it.  A chunk whose digest stands in a document with a smaller id is a
repeat, and neighbouring repeats of some length together are a repeated passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plancast.llm.tables import saved
from plancast.llm.text import CASED, pieces, prefix_hash, span_hash

#: Bytes that a cut depends on, the least and the largest size of a chunk, and the bits that must be 0.
WINDOW, LEAST, LONGEST, BITS = 16, 16, 256, 5
#: Repeated chunks in a row count as a passage from so many bytes.
PASSAGE = 100

_GEAR = (CASED >> np.uint64(32)).astype(np.uint32)


def cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Ends of all chunks, in order; every row with text ends one."""
    gear = _GEAR[data]
    for width in (1, 2, 4, 8):
        gear[width:] += gear[:-width] << np.uint32(width)
    hit = np.flatnonzero((gear >> np.uint32(WINDOW - BITS)) & np.uint32((1 << BITS) - 1) == 0) + 1
    # The first bytes of a row have no full window of their own.
    row = np.searchsorted(offsets, hit - 1, "right") - 1
    hit = hit[hit - offsets[row] >= WINDOW]
    hit = hit[np.diff(hit, prepend=-LEAST) >= LEAST]
    ends = np.union1d(hit, offsets[1:][np.diff(offsets) > 0])
    # Text that repeats one word over and over may never hit: cut it at even distances.
    starts = np.concatenate([[0], ends[:-1]])
    more = (ends - starts - 1) // LONGEST
    step = np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more) + 1
    return np.union1d(ends, np.repeat(starts, more) + step * LONGEST)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in pieces(batch.column(1)):
            if not len(data):
                continue
            ends = cuts(data, offsets)
            starts = np.concatenate([[0], ends[:-1]])
            row = np.searchsorted(offsets, starts, "right") - 1
            digest = span_hash(prefix_hash(data, CASED), starts, ends) + (ends - starts).astype(np.uint64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(first + row)), pa.array(digest.view(np.int64)),
                    pa.array((starts - offsets[row]).astype(np.int32)), pa.array((ends - offsets[row]).astype(np.int32)),
                ],
                ["id", "digest", "start", "end"],
            )


def repeated_passages(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Passages of documents that already stand in documents with smaller ids.

    Returns ``<id>, start, end, source``: bytes of the UTF-8 text, the end exclusive, and
    the smallest id that holds the passage's first chunk.  Null and empty texts and rows
    without an id have none; of rows that repeat an id, none repeats another.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id is not null")
    chunks = texts.mapInArrow(_chunks, "id long, digest long, start int, end int").where("digest is not null and id is not null").repartition("digest")
    # Reading all columns here too lets both uses of the chunks share one shuffle.
    read = F.max(F.greatest("start", "end")).alias("read")
    owners = chunks.groupBy("digest").agg(F.min("id").alias("source"), F.max("id").alias("last"), read)
    owners = owners.where("source < last and read is not null")
    repeats = saved(chunks.join(owners.select("digest", "source"), "digest").where("id > source"), "repeated-chunks")
    spans = repeats.groupBy("id").agg(F.array_sort(F.collect_set(F.struct("start", "end", "source"))).alias("spans"))

    def joined(done, x):
        last = F.element_at(done, -1)
        grown = F.struct(last["start"].alias("start"), F.greatest(last["end"], x["end"]).alias("end"), last["source"].alias("source"))
        adjoins = (F.size(done) > 0) & (F.get(done, F.size(done) - 1)["end"] >= x["start"])
        return F.when(adjoins, F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(grown))).otherwise(F.concat(done, F.array(x)))

    none = F.array().cast("array<struct<start:int,end:int,source:bigint>>")
    passages = spans.select("id", F.explode(F.aggregate("spans", none, joined)).alias("p"))
    passages = passages.where(F.col("p.end") - F.col("p.start") >= PASSAGE)
    return passages.select(F.col("id").alias(id_column), "p.start", "p.end", "p.source")
