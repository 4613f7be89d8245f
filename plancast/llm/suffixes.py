"""Removal of byte strings that repeat across documents, by suffix arrays.

Every string of 50 bytes that lies in two documents has the same smallest hash of 24
bytes in both.  Texts are therefore cut into stretches of strings that agree on this
hash, and only stretches whose hash occurs in several documents go on.  A stretch that
an earlier document holds whole is a repeat as it is.  The first copies of the others
are dealt to shards by their hash, and each shard's suffix array brings equal strings
together: suffixes are classified, the leftmost smaller ones are sorted, the rest is
induced from them, and neighbours are compared over their common prefix.  A hash with
more different stretches than a shard holds is split into its strings instead, whose
first holders an aggregate finds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plancast.llm.tables import saved
from plancast.llm.text import CASED, pieces, prefix_hash, span_hash

LENGTH, GRAM = 50, 24
#: Strings that one stretch holds at most.
MOST = LENGTH - GRAM + 1
SHARD_ROWS = 16_384
#: A stretch's start times this, plus its number of strings, is its place: one number to shuffle.
PLACE = 64


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in pieces(batch.column(1)):
            if len(data) < LENGTH:
                continue
            sums = prefix_hash(data, CASED)
            at = np.arange(len(data) - GRAM + 1)
            low = (span_hash(sums, at, at + GRAM) >> np.uint64(16)).astype(np.int64)
            for width in (1, 2, 4, 8):
                low = np.minimum(low[:-width], low[width:])
            low = np.minimum(low[: len(data) - LENGTH + 1], low[MOST - 16 :])
            row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(low)]
            inside = np.arange(len(low)) + LENGTH <= offsets[row + 1]
            new = np.ones(len(low), bool)
            new[1:] = (low[1:] != low[:-1]) | (row[1:] != row[:-1])
            starts = np.flatnonzero(new)
            since = np.arange(len(low)) - np.repeat(starts, np.diff(np.append(starts, len(low))))
            starts = np.flatnonzero(inside & (since % MOST == 0))
            # A stretch ends before the next one and with the last string of its row.
            following = np.append(np.flatnonzero(since % MOST == 0), len(low))
            ends = following[np.searchsorted(following, starts, "right")]
            ends = np.minimum(ends, offsets[row[starts] + 1] - LENGTH + 1)
            digest = span_hash(sums, starts, ends + LENGTH - 1)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(first + row[starts])), pa.array(low[starts]), pa.array(digest.view(np.int64)),
                    pa.array((starts - offsets[row[starts]]) * PLACE + ends - starts),
                ],
                ["id", "low", "digest", "place"],
            )


def suffix_array(text: np.ndarray, words: np.ndarray) -> np.ndarray:
    """All suffixes in the order of their first 56 symbols at least.

    ``text`` ends with its smallest symbol, and ``words`` has the eight symbols from
    each place as one number.
    """
    n = len(text)
    change = np.append(np.flatnonzero(np.diff(text.astype(np.int32))), n - 1)
    following = np.minimum(change[np.searchsorted(change, np.arange(n))] + 1, n - 1)
    smaller = text < text[following]
    smaller[-1] = True
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    leftmost = leftmost[np.lexsort([words[leftmost + 8 * k] for k in range(6, -1, -1)])]

    count = np.bincount(text, minlength=257)
    end = np.cumsum(count)
    start = end - count
    held = np.bincount(text[leftmost], minlength=257)
    order = np.zeros(n, np.int64)
    tails = np.split(leftmost, np.cumsum(held)[:-1])

    def induce(found: np.ndarray, kind: bool, edge: np.ndarray, step: int) -> None:
        before = found[found > 0] - 1
        before = before[smaller[before] == kind]
        before = before[np.argsort(text[before], kind="stable")]
        symbols, first, many = np.unique(text[before], return_index=True, return_counts=True)
        rank = np.arange(len(before)) - np.repeat(first, many)
        order[np.repeat(edge[symbols], many) + step * rank] = before
        edge[symbols] += step * many

    head = start.copy()
    for symbol in np.flatnonzero(count):
        done = start[symbol]
        while done < head[symbol]:
            done, found = head[symbol], order[done : head[symbol]]
            induce(found.copy(), False, head, 1)
        induce(tails[symbol], False, head, 1)
    tail = end - 1
    for symbol in np.flatnonzero(count)[::-1]:
        done = end[symbol] - 1
        while done > tail[symbol]:
            done, found = tail[symbol], order[tail[symbol] + 1 : done + 1]
            induce(found[::-1].copy(), True, tail, -1)
        induce(order[start[symbol] : head[symbol]][::-1].copy(), True, tail, -1)
    order[0] = n - 1
    return order


def _first_holders(table: pa.Table) -> pa.Table:
    """Strings of a shard's stretches that a document with a smaller id holds too."""
    ids, starts = table["id"].to_numpy(), table["start"].to_numpy()
    parts = [np.frombuffer(x, np.uint8) for x in table["bytes"].to_pylist()]
    lengths = np.array([len(x) + 1 for x in parts])
    text = np.zeros(lengths.sum(), np.uint16)
    row = np.repeat(np.arange(len(parts)), lengths)
    ends = np.cumsum(lengths) - 1
    filled = np.ones(len(text), bool)
    filled[ends] = False
    text[filled] = np.concatenate(parts).astype(np.uint16) + 1
    # Eight symbols as one number; symbols of nine bits don't fit, so bytes do, and a
    # stretch's end reads as 0: strings that cross it aren't compared.
    words = np.zeros(len(text) + 64, np.uint64)
    words[: len(text)] = np.where(filled, text - 1, 0)
    for width in (1, 2, 4):
        words[:-width] = (words[:-width] << np.uint64(8 * width)) | words[width:]
    order = suffix_array(text, words)
    order = order[order + LENGTH <= ends[row[order]]]
    same = np.ones(max(0, len(order) - 1), bool)
    for gap in (0, 8, 16, 24, 32, 40, LENGTH - 8):
        same &= words[order[1:] + gap] == words[order[:-1] + gap]
    group = np.flatnonzero(np.append(True, ~same))
    least = np.minimum.reduceat(ids[row[order]], group)
    least = np.repeat(least, np.diff(np.append(group, len(order))))
    found = np.sort(order[least < ids[row[order]]])
    new = np.flatnonzero(np.append(True, np.diff(found) != 1)) if len(found) else found
    last = found[np.append(new[1:], len(found)) - 1] if len(found) else found
    begin = found[new]
    at = starts[row[begin]] + begin - (ends[row[begin]] + 1 - lengths[row[begin]])
    return pa.table({"id": ids[row[begin]], "start": at.astype(np.int32), "end": (at + last - begin + LENGTH).astype(np.int32)})


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of every wanted stretch."""
    for batch in batches:
        ids, at, size, found = [], [], [], []
        for id_, text, wanted in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
            data = (text.as_py() or "").encode()
            for x in wanted:
                ids.append(id_), at.append(x["start"]), size.append(x["low"])
                found.append(data[x["start"] : x["start"] + x["strings"] + LENGTH - 1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(size, pa.int64()), pa.array(at, pa.int32()), pa.array(found, pa.binary())],
            ["id", "low", "start", "bytes"],
        )


def _later_holders(cut: DataFrame) -> DataFrame:
    """Every string of the stretches that a document with a smaller id holds too."""
    strings = cut.select("id", "start", "bytes", F.explode(F.sequence(F.lit(0), F.length("bytes") - LENGTH)).alias("at"))
    strings = strings.select("id", (F.col("start") + F.col("at")).alias("start"), F.expr(f"substring(bytes, at + 1, {LENGTH})").alias("string"))
    strings = saved(strings, "common-strings")
    least = strings.groupBy("string").agg(F.min("id").alias("least"), F.max("id").alias("last")).where("least < last")
    later = strings.join(least, "string").where("id > least")
    return later.select("id", "start", (F.col("start") + LENGTH).alias("end"))


def without_repeats(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every document's bytes without the strings that a document with a smaller id holds.

    Returns ``<id>, n_bytes, n_removed, n_spans, kept`` with one row per input row; ``kept``
    is binary, as a cut can fall within a character.  Null and empty texts have no bytes.
    Ids are expected to be unique; rows without an id are left as they are.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    known = texts.where("id is not null")
    rows = known.mapInArrow(_stretches, "id long, low long, digest long, place long").where("low is not null").repartition("low")
    # Reading all columns here too lets both uses of the rows share one shuffle.
    read = F.max(F.greatest("digest", "place")).alias("read")
    shared = rows.groupBy("low").agg(F.min("id").alias("a"), F.max("id").alias("b"), read).where("a < b and read is not null")
    start, strings = (F.col("place") / PLACE).cast("int"), (F.col("place") % PLACE).cast("int")
    rows = rows.join(shared.select("low"), "low").select("id", "low", "digest", start.alias("start"), strings.alias("strings"))
    rows = saved(rows, "shared-stretches")
    first = rows.groupBy("low", "digest").agg(F.min("id").alias("first"))
    several = first.groupBy("low").agg(F.count("*").alias("kinds")).where("kinds > 1")
    first = first.join(several, "low", "left")
    # The first holder of a stretch has nothing to lose, unless others of its hash differ.
    rows = rows.join(first, ["low", "digest"]).where("id > first or kinds > 1")
    rows = saved(rows.select("id", "low", "start", "strings", (F.col("id") > F.col("first")).alias("later"), "kinds"), "first-stretches")
    whole = rows.where("later").select("id", "start", (F.col("start") + F.col("strings") + LENGTH - 1).alias("end"))

    def cut(wanted: DataFrame) -> DataFrame:
        wanted = wanted.groupBy("id").agg(F.collect_list(F.struct("low", "start", "strings")).alias("wanted"))
        return known.join(wanted, "id").mapInArrow(_cut_out, "id long, low long, start int, bytes binary")

    wanted = rows.where("not later and kinds > 1")
    common = F.col("kinds") > SHARD_ROWS
    n_common, n_others = wanted.agg(F.count_if(common), F.count_if(~common)).first()
    shards = n_others // SHARD_ROWS + 1
    others = cut(wanted.where(~common)).groupBy(F.pmod(F.hash("low"), F.lit(shards)).alias("shard"))
    partly = others.applyInArrow(_first_holders, "id long, start int, end int")
    if n_common:
        partly = partly.union(_later_holders(cut(wanted.where(common))))
    spans = whole.union(partly).groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for id_, text, spans in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                data, kept, at, count, gone = (text.as_py() or "").encode(), [], 0, 0, 0
                for x in sorted(spans or (), key=lambda x: x["start"]):
                    if x["start"] > at or not count:
                        kept.append(data[at : x["start"]])
                        count, at = count + 1, x["start"]
                    gone += max(0, x["end"] - at)
                    at = max(at, x["end"])
                kept.append(data[at:])
                out.append({"id": id_, "n_bytes": len(data), "n_removed": gone, "n_spans": count, "kept": b"".join(kept)})
            schema = pa.schema([("id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])
            yield pa.RecordBatch.from_pylist(out, schema)

    result = texts.join(spans, "id", "left").mapInArrow(removed, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return result.withColumnRenamed("id", id_column)
