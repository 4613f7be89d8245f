"""Vectorised access to the words of an Arrow text column.

Texts are handled as one run of UTF-8 bytes with document offsets.  A word's
64-bit hash comes from prefix sums of a polynomial over its bytes, so a batch
costs a few numpy passes and no Python work per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_MULTIPLIER), -1, 1 << 64))
_powers: dict[int, np.ndarray] = {}


def byte_kinds(kinds: dict[int, str], other: int) -> np.ndarray:
    """A kind for each byte value: that of the ASCII characters listed, or ``other``."""
    table = np.full(256, other, np.uint8)
    for kind, characters in kinds.items():
        table[list(characters.encode("ascii"))] = kind
    return table


_CONTROLS = "".join(map(chr, range(32))) + "\x7f"
_LETTERS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_MARKS = "".join(c for c in map(chr, range(33, 127)) if c not in _LETTERS)
#: Words between white space.
WORDS = byte_kinds({0: " \t\n\x0b\x0c\r"}, 1)
#: Words of letters, digits and all characters beyond ASCII.
LETTERS = byte_kinds({0: _CONTROLS + " " + _MARKS}, 1)
#: The same, and runs of punctuation as words of their own.
LETTERS_AND_MARKS = byte_kinds({0: _CONTROLS + " ", 2: _MARKS}, 1)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * _MULTIPLIER)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


#: A hash value for each byte; A-Z count as a-z.
FOLDED = _byte_values()
#: The same with upper and lower case apart.
CASED = mix(np.arange(1, 257, dtype=np.uint64) * _MULTIPLIER)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the offsets of its rows; null reads as empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def pieces(column: pa.Array, size: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Whole rows in runs of about ``size`` bytes: first row, bytes, offsets."""
    data, at = text_bytes(column)
    row, rows = 0, len(at) - 1
    while row < rows:
        last = max(row + 1, int(np.searchsorted(at, at[row] + size, "right")) - 1)
        last = min(last, rows)
        yield row, data[at[row] : at[last]], at[row : last + 1] - at[row]
        row = last


def _power(base: np.uint64, n: int) -> np.ndarray:
    known = _powers.get(int(base))
    if known is None or len(known) < n:
        known = np.full(1 << max(16, int(n).bit_length()), base, np.uint64)
        known[0] = 1
        _powers[int(base)] = known = np.cumprod(known, dtype=np.uint64)
    return known[:n]


def prefix_hash(data: np.ndarray, values: np.ndarray = FOLDED) -> np.ndarray:
    """Prefix sums from which ``span_hash`` reads the hash of any byte span."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * _power(_MULTIPLIER, len(data)), out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes in each span, the same wherever the span lies."""
    return mix((sums[ends] - sums[starts]) * _power(_INVERSE, len(sums))[starts])


def word_spans(
    data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray = WORDS
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the index of each row's first word.

    ``kinds`` gives each byte value a kind; a word is a longest run of one kind
    within a row, and bytes of kind 0 lie between words.
    """
    kind = np.zeros(len(data) + 2, np.uint8)
    kind[1:-1] = kinds[data]
    here = kind[1:-1]
    starts = (here > 0) & (here != kind[:-2])
    ends = (here > 0) & (here != kind[2:])
    inner = offsets[1:-1]
    first, last = inner[inner < len(data)], inner[inner > 0] - 1
    starts[first] = here[first] > 0
    ends[last] = here[last] > 0
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, offsets)
