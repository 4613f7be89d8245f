"""Byte-level BPE as a transducer, and its decoding as a stream.

A text is cut by the split pattern; each piece runs through a finite-state
transducer over its bytes.  In a BPE encoding every prefix of a piece ends in
exactly one token that fits the token before it, and a step tells that token.  A
state holds only what later bytes depend on: the unfinished stretches that some
longer token could still take in, with the token before each.  When none is left,
all tokens up to there are certain and emitted, so the lookahead never exceeds the
longest token by much.  States and transitions are found when a text first needs
them and kept for later pieces.
"""

from __future__ import annotations

import base64
import codecs
import gc
import os
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Contractions, words, numbers, other marks and white space, as the vocabulary expects.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Tables in memory make room beyond so many entries; results don't depend on it.
STATES, PAIRS, PIECES = 1 << 18, 1 << 18, 1 << 17
DECODE_BLOCK = 4096


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Tokens and their ranks from a file of base64 tokens and numbers.

    Without a path it is the 50k byte-level vocabulary in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


class Transducer:
    """Token ids of a piece's bytes, by transitions that are built when first used."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.lengths = {rank: len(token) for token, rank in ranks.items()}
        # All tokens as a tree of bytes: the root is 0, and each node knows its token.
        self.below: dict[int, int] = {}
        self.token: list[int | None] = [None]
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                node = self.below.setdefault(node << 8 | byte, len(self.token))
                if node == len(self.token):
                    self.token.append(None)
            self.token[node] = rank
        self.inner = {step >> 8 for step in self.below}
        self.edges: dict[tuple[int, int], list[tuple[bytes, float]]] = {}
        self.fits: dict[tuple[int, int], bool] = {}
        self.restart()

    def restart(self) -> None:
        start = ((0, None),)
        self.states, self.numbers = [start], {start: 0}
        #: States without unfinished stretches.
        self.certain: set[int] = set()
        self.steps: dict[int, tuple[int, int]] = {}

    def edge(self, token: int, side: int) -> list[tuple[bytes, float]]:
        """What stands at a token's first (0) or last (-1) place while BPE builds it:
        each part, and the rank of the merge that takes it in."""
        found = self.edges.get((token, side))
        if found is None:
            text = self.tokens[token]
            parts = [text[k : k + 1] for k in range(len(text))]
            found = []
            while len(parts) > 1:
                ranks = [self.ranks.get(a + b, float("inf")) for a, b in zip(parts, parts[1:])]
                k = min(range(len(ranks)), key=ranks.__getitem__)
                if k == (0 if side == 0 else len(ranks) - 1):
                    found.append((parts[side], ranks[k]))
                parts[k : k + 2] = [parts[k] + parts[k + 1]]
            self.edges[token, side] = found = [*found, (text, float("inf"))]
        return found

    def follows(self, left: int | None, right: int) -> bool:
        """Whether BPE leaves these two tokens side by side: no merge across their
        border comes before the merges that build them."""
        if left is None:
            return True
        known = self.fits.get((left, right))
        if known is None:
            if len(self.fits) > PAIRS:
                self.fits.clear()
            known, lefts, rights, i, j = True, self.edge(left, -1), self.edge(right, 0), 0, 0
            while i < len(lefts) and j < len(rights):
                (a, a_ends), (b, b_ends) = lefts[i], rights[j]
                across = self.ranks.get(a + b)
                if across is not None and across < a_ends and across <= b_ends:
                    known = False
                    break
                i, j = (i + 1, j) if a_ends <= b_ends else (i, j + 1)
            self.fits[left, right] = known
        return known

    def step(self, state: int, byte: int) -> tuple[int, int]:
        """The state after ``byte``, and the token that ends there."""
        below, tokens, inner = self.below, self.token, self.inner
        grown, ending = [], None
        for node, last in self.states[state]:
            node = below.get(node << 8 | byte)
            if node is None:
                continue
            if ending is None and (token := tokens[node]) is not None:
                fits = self.fits.get((last, token))
                if self.follows(last, token) if fits is None else fits:
                    ending = token
            if node in inner:
                grown.append((node, last))
        target = (*grown, (0, ending))
        number = self.numbers.get(target)
        if number is None:
            number = self.numbers[target] = len(self.states)
            self.states.append(target)
            if not grown:
                self.certain.add(number)
        self.steps[state << 8 | byte] = found = number, ending
        return found

    def settled(self, ends: list[int]) -> list[int]:
        """The tokens of a stretch, from the token that ends at each of its bytes."""
        ids, at, lengths = [], len(ends), self.lengths
        while at:
            ids.append(ends[at - 1])
            at -= lengths[ids[-1]]
        ids.reverse()
        return ids

    def encode(self, piece: bytes) -> tuple[int, ...]:
        if len(self.states) > STATES:
            self.restart()
        state, ids, ends, known, certain = 0, [], [], self.steps.get, self.certain
        for byte in piece:
            state, end = known(state << 8 | byte) or self.step(state, byte)
            ends.append(end)
            if state in certain:
                ids += self.settled(ends)
                ends = []
        return (*ids, *self.settled(ends))


class _Pieces(dict):
    """Ids of pieces seen before; the least recent ones make room for new ones."""

    def __init__(self, transducer: Transducer):
        self.transducer, self.older = transducer, {}

    def __missing__(self, piece: str) -> tuple[int, ...]:
        ids = self.older.get(piece) or self.transducer.encode(piece.encode())
        if len(piece) < 32:
            if len(self) >= PIECES:
                self.older = dict(self)
                self.clear()
            self[piece] = ids
        return ids


_encoders: dict[int, _Pieces] = {}
_split = regex.compile(SPLIT)


def token_ids(pieces: _Pieces, text: str) -> np.ndarray:
    """Ids of a whole text."""
    return np.fromiter(chain.from_iterable(map(pieces.__getitem__, _split.findall(text))), np.int32)


def decoded(tokens: dict[int, bytes], ids: np.ndarray) -> str:
    """Text of the ids, read in blocks; a character's bytes can lie in several of them."""
    reader = codecs.getincrementaldecoder("utf-8")("replace")
    text = [
        reader.decode(b"".join(map(tokens.__getitem__, ids[k : k + DECODE_BLOCK].tolist())))
        for k in range(0, len(ids), DECODE_BLOCK)
    ]
    return "".join(text) + reader.decode(b"", True)


def _known_pieces(key: int, shared: Broadcast) -> _Pieces:
    """The tables of this Python process for a vocabulary, built when first used."""
    pieces = _encoders.get(key)
    if pieces is None:
        _encoders.clear()
        gc.set_threshold(1_000_000)  # the tables are large and hold no cycles
        pieces = _encoders[key] = _Pieces(Transducer(shared.value))
    return pieces


def _lists(rows: list[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, rows)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *rows])))


def encoder(spark: SparkSession, ranks: dict[bytes, int]):
    """A function from a text column to its token ids; null and empty texts have none."""
    shared, key = spark.sparkContext.broadcast(ranks), hash(frozenset(ranks.items()))

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        pieces = _known_pieces(key, shared)
        return _lists([token_ids(pieces, text.as_py() or "") for text in texts])

    # Else Spark would run it again for every use of its result.
    return encode.asNondeterministic()


def round_trip(spark: SparkSession, ranks: dict[bytes, int]):
    """A function from a text column to its token ids (``ids``) and the text decoded from
    them (``decoded``), with one Python process and one set of tables for both ways."""
    shared, key = spark.sparkContext.broadcast(ranks), hash(frozenset(ranks.items()))

    @F.arrow_udf("ids array<int>, decoded string")
    def there_and_back(texts: pa.Array) -> pa.Array:
        pieces = _known_pieces(key, shared)
        rows = [token_ids(pieces, text.as_py() or "") for text in texts]
        back = pa.array([decoded(pieces.transducer.tokens, ids) for ids in rows], pa.string())
        return pa.StructArray.from_arrays([_lists(rows), back], ["ids", "decoded"])

    return there_and_back.asNondeterministic()


def decoder(spark: SparkSession, ranks: dict[bytes, int]):
    """A function from a column of token ids to text; null reads as no tokens."""
    shared = spark.sparkContext.broadcast({rank: token for token, rank in ranks.items()})

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        none = np.zeros(0, np.int32)
        return pa.array([decoded(shared.value, x.values.to_numpy() if x.is_valid else none) for x in ids], pa.string())

    return decode


def digits(ids: Column) -> Column:
    """Decimal ids joined by one space."""
    return F.concat_ws(" ", ids.cast("array<string>"))
