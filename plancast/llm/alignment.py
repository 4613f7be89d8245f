"""Aligns the tokens that two tokenizers make of the same text.

Both token sequences cover the same bytes.  Where tokens of both end at one byte, the text
can be cut; between two cuts lies a group of tokens that correspond only as a whole.  Cuts
are found by divide and conquer: from the middle of an interval outwards, each token end is
looked up among the other sequence's ends by bisection, and both halves go on from the first
that is common.  All intervals of a block of texts are halved together.

Counts over the corpus are joined by block: a block sends each pair of token ids once, with
its number of links, and gets the totals back, so the most frequent pairs weigh no more than
others.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plancast.llm.bpe import SPLIT, read_ranks
from plancast.llm.tables import saved

#: Texts are aligned in runs of about so many bytes, which suits the caches, and counted in larger blocks.
STEP_BYTES, BLOCK_BYTES = 1 << 18, 1 << 21
#: Rows of blocks are large, and a scan holds a row group's rows at once: a few each will do.
FEW_ROWS = {"parquet.block.size": str(4 << 20), "parquet.page.size.row.check.min": "1", "parquet.page.size.row.check.max": "1"}
#: Pairs of ids in one number: the second tokenizer has fewer ids than this.
PAIR = 1 << 20


class Tokenizers:
    """A byte-level vocabulary of ranks and a SentencePiece model, read from one folder."""

    def __init__(self, folder: str):
        ranks = read_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken"))
        self.first = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
        self.first_bytes = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.first_bytes[rank] = token
        self.second_bytes = [self._piece(k) for k in range(self.second.vocab_size())]
        self.lengths = [np.array([len(x) for x in table]) for table in (self.first_bytes, self.second_bytes)]

    def _piece(self, number: int) -> bytes:
        piece = self.second.id_to_piece(number)
        if self.second.is_byte(number):
            return bytes([int(piece[3:5], 16)])
        return piece.replace("▁", " ").encode()

    @cached_property
    def digits(self) -> list[str]:
        """Every id as text, followed by each of the marks that can stand behind it."""
        most = max(map(len, self.lengths))
        return [f"{k}{mark}" for k in range(most) for mark in (",", "|", ";", "")]

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of both tokenizers for each text behind a space; none where either loses bytes."""
        spaced = [" " + text if text else "" for text in texts]
        both = [self.first.encode_ordinary(text) for text in spaced], self.second.encode(texts, num_threads=1)
        for k, text in enumerate(spaced):
            whole = text.encode()
            for ids, table in zip(both, (self.first_bytes, self.second_bytes)):
                if b"".join(map(table.__getitem__, ids[k])) != whole:
                    both[0][k], both[1][k] = [], []
                    break
        return both


@lru_cache(maxsize=1)
def _tokenizers(folder: str) -> Tokenizers:
    return Tokenizers(folder)


def common_cuts(ends: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Positions in ``ends`` after which both sequences can be cut, in order.

    Both are increasing and have the same last value.
    """
    if not len(ends):
        return np.zeros(0, np.int64)
    last = len(ends) - 1
    low, high, found = np.zeros(1, np.int64), np.full(1, last), [np.full(1, last)]
    while len(low):
        middle = (low + high) // 2
        cut = np.full(len(low), -1)
        left, away = np.flatnonzero(low < high), 0
        # Outwards from the middle: the same distance below and above it, until a cut shows.
        while len(left):
            for at in (middle[left] - away, middle[left] + away) if away else (middle[left],):
                inside = (at >= low[left]) & (at < high[left]) & (cut[left] < 0)
                here, at = left[inside], at[inside]
                common = others[np.searchsorted(others, ends[at])] == ends[at]
                cut[here[common]] = at[common]
            away += 1
            open_ = (cut[left] < 0) & ((middle[left] - away >= low[left]) | (middle[left] + away < high[left]))
            left = left[open_]
        split = cut >= 0
        cut, low, high = cut[split], low[split], high[split]
        found.append(cut)
        low, high = np.concatenate([low, cut + 1]), np.concatenate([cut, high])
        wide = low < high
        low, high = low[wide], high[wide]
    return np.sort(np.concatenate(found))


@dataclass
class Aligned:
    """Tokens of a run of texts, one behind the other, and what belongs together."""

    ids: tuple[np.ndarray, np.ndarray]
    #: Number of tokens of each text, by tokenizer.
    counts: tuple[np.ndarray, np.ndarray]
    #: The group of every token, by tokenizer, and the number of groups up to each text's end.
    groups: tuple[np.ndarray, np.ndarray]
    group_ends: np.ndarray
    #: Every pair of tokens that share bytes, as positions, and the number of links up to each text's end.
    links: tuple[np.ndarray, np.ndarray]
    link_ends: np.ndarray


def align(both: tuple[list[list[int]], list[list[int]]], lengths: list[np.ndarray]) -> Aligned:
    """Groups and links of texts that each cover the same bytes in both tokenizations."""
    counts = tuple(np.array([len(x) for x in lists], np.int64) for lists in both)
    ids = tuple(np.fromiter((i for x in lists for i in x), np.int64, n.sum()) for lists, n in zip(both, counts))
    ends = tuple(np.cumsum(table[x]) for table, x in zip(lengths, ids))
    cuts = common_cuts(*ends)
    last = tuple(np.searchsorted(e, ends[0][cuts]) for e in ends)
    groups = tuple(np.repeat(np.arange(len(cuts)), np.diff(x, prepend=-1)) for x in last)
    # Each stretch between neighbouring ends of either side lies in one token of both.
    stretches = np.concatenate(ends)
    stretches.sort(kind="stable")
    stretches = stretches[np.diff(stretches, prepend=-1) > 0]
    links = tuple(np.searchsorted(e, stretches) for e in ends)
    text_ends = np.cumsum(counts[0])
    bytes_to = np.concatenate([[0], ends[0]])[text_ends]
    return Aligned(
        ids, counts, groups, np.searchsorted(ends[0][cuts], bytes_to, "right"), links, np.searchsorted(stretches, bytes_to, "right")
    )


def group_texts(aligned: Aligned, digits: list[str]) -> Iterator[str]:
    """The groups of each text as ``a1,a2|b1;a3|b2,b3``: ids of both sides in order."""
    (a, b), (ga, gb) = aligned.ids, aligned.groups
    n = int(aligned.group_ends[-1]) if len(aligned.group_ends) else 0
    firsts = [np.searchsorted(g, np.arange(n + 1)) for g in (ga, gb)]
    places = np.arange(len(a)) + firsts[1][ga], np.arange(len(b)) + firsts[0][gb + 1]
    codes = np.zeros(len(a) + len(b), np.int64)
    codes[places[0]], codes[places[1]] = 4 * a, 4 * b
    codes[places[0][firsts[0][1:] - 1]] += 1
    codes[places[1][firsts[1][1:] - 1]] += 2
    ends = np.cumsum(aligned.counts[0] + aligned.counts[1])
    full = (aligned.counts[0] > 0).nonzero()[0]
    codes[ends[full] - 1] += 1
    start = 0
    for end in ends.tolist():
        yield "".join(map(digits.__getitem__, codes[start:end].tolist()))
        start = end


def _texts(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.Array, list[str]]]:
    """Ids and texts in runs of about ``size`` bytes, across the borders of batches."""
    ids, texts, held = [], [], 0
    for batch in batches:
        first = 0
        for row, text in enumerate(batch.column("text").to_pylist()):
            texts.append(text or "")
            held += len(texts[-1])
            if held >= size:
                yield pa.concat_arrays([*ids, batch.column("id").slice(first, row + 1 - first)]), texts
                ids, texts, held, first = [], [], 0, row + 1
        ids.append(batch.column("id").slice(first))
    if texts:
        yield pa.concat_arrays(ids), texts


_DOCUMENT = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


def _blocks(folder: str):
    """A row for each block of texts: what is known of each text, the links of each as
    positions in the block's list of id pairs, and that list with the links of each pair."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _tokenizers(folder)

        def aligned(parts: list[tuple[pa.Array, list[np.ndarray], list[str], np.ndarray]]) -> pa.RecordBatch:
            ids = pa.concat_arrays([p[0] for p in parts])
            numbers = [pa.array(np.concatenate(x)) for x in zip(*(p[1] for p in parts))]
            shown = pa.array([s for p in parts for s in p[2]])
            pairs, places, links = np.unique(np.concatenate([p[3] for p in parts]), return_inverse=True, return_counts=True)
            one = lambda x: pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x)
            documents = pa.StructArray.from_arrays([ids, *numbers, shown], ["id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"])
            columns = [documents, pa.array(places.astype(np.int32)), pa.array(pairs), pa.array(links)]
            return pa.RecordBatch.from_arrays([one(x) for x in columns], ["documents", "places", "pairs", "links"])

        parts, held = [], 0
        for ids, texts in _texts(batches, STEP_BYTES):
            found = align(known.encode(texts), known.lengths)
            shown = [hashlib.sha256(x.encode()).hexdigest() if x else "" for x in group_texts(found, known.digits)]
            numbers = [*found.counts, np.diff(found.group_ends, prepend=0), np.diff(found.link_ends, prepend=0)]
            pairs = found.ids[0][found.links[0]] * PAIR + found.ids[1][found.links[1]]
            parts.append((ids, numbers, shown, pairs))
            held += sum(map(len, texts))
            if held >= BLOCK_BYTES:
                yield aligned(parts)
                parts, held = [], 0
        if parts:
            yield aligned(parts)

    return run


def _counted(key: tuple, blocks: pa.Table, totals: pa.Table) -> pa.Table:
    """Add up the corpus-wide counts over each text's links."""
    documents = blocks["documents"].combine_chunks().flatten()
    places = blocks["places"].combine_chunks().flatten().to_numpy()
    total, best = np.zeros(len(totals), np.int64), np.zeros(len(totals), np.int64)
    at = totals["place"].to_numpy()
    total[at], best[at] = totals["total"].to_numpy(), totals["best"].to_numpy()
    ends = np.cumsum(documents.field("n_links").to_numpy())
    sums = [np.diff(np.concatenate([[0], np.cumsum(x[places])])[ends], prepend=0) for x in (best, total)]
    names = ["id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    return pa.table([*(documents.field(n) for n in names), *map(pa.array, sums)], [*names, "n_best", "count_sum"])


def alignment_report(
    documents: DataFrame, folder: str | None = None, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document.

    ``folder`` holds ``byte_bpe_50k.tiktoken`` and ``piece_bpe_32k.model``; by default the
    environment variable TOKENIZER_DIR names it.  Returns ``<id>, n_a, n_b, n_groups, n_links,
    groups_sha256, n_best, count_sum``.  Two tokens link where they share bytes; an id pair's
    count is its number of links in the corpus.  ``n_best`` are the links whose count no other
    pair with the same second id exceeds, ``count_sum`` adds the counts of all links.

    Null and empty texts, and texts whose bytes a tokenizer changes, have no tokens: zeros and
    an empty string.  Rows may repeat an id.  An empty table gives an empty result.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = dict(rows.dtypes)["id"]
    schema = f"documents array<struct<id:{kind},n_a:long,n_b:long,n_groups:long,n_links:long,groups_sha256:string>>"
    blocks = rows.mapInArrow(_blocks(folder or os.environ["TOKENIZER_DIR"]), f"{schema}, places array<int>, pairs array<long>, links array<long>")
    blocks = saved(blocks.withColumn("block", F.monotonically_increasing_id()), "aligned-blocks", **FEW_ROWS)
    pairs = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "links")).alias("place", "p"))
    pairs = pairs.select("block", "place", F.col("p.pairs").alias("pair"), F.col("p.links").alias("links"))
    counts = pairs.groupBy("pair").agg(F.sum("links").alias("total"))
    highest = counts.groupBy((F.col("pair") % PAIR).alias("second")).agg(F.max("total").alias("highest"))
    counts = counts.join(highest, F.col("pair") % PAIR == F.col("second"))
    counts = counts.select("pair", "total", (F.col("total") == F.col("highest")).cast("long").alias("best"))
    totals = pairs.select("block", "place", "pair").join(counts, "pair").select(F.col("block").alias("of"), "place", "total", "best")
    held = blocks.select("block", "documents", "places")
    found = held.groupBy("block").cogroup(totals.groupBy("of")).applyInArrow(_counted, f"id {kind}, {_DOCUMENT}, n_best long, count_sum long")
    return found.withColumnRenamed("id", id_column)


def token_groups(
    documents: DataFrame, folder: str | None = None, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The groups of corresponding tokens themselves: ``<id>, groups``, each group with the ids
    of both tokenizers (``a`` and ``b``) in order.  Texts without tokens have no groups."""
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind, folder = dict(rows.dtypes)["id"], folder or os.environ["TOKENIZER_DIR"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _tokenizers(folder)
        for ids, texts in _texts(batches, STEP_BYTES):
            found = align(known.encode(texts), known.lengths)
            n = int(found.group_ends[-1])
            sides = [
                pa.ListArray.from_arrays(pa.array(np.searchsorted(g, np.arange(n + 1)).astype(np.int32)), pa.array(x.astype(np.int32)))
                for g, x in zip(found.groups, found.ids)
            ]
            ends = pa.array(np.concatenate([[0], found.group_ends]).astype(np.int32))
            groups = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(sides, ["a", "b"]))
            yield pa.RecordBatch.from_arrays([ids, groups], ["id", "groups"])

    return rows.mapInArrow(run, f"id {kind}, groups array<struct<a:array<int>,b:array<int>>>").withColumnRenamed("id", id_column)
