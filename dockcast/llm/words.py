"""Words of whole text columns as 64-bit hashes, computed on Arrow buffers.

A word is a run of bytes other than white space (space, tab, line feed, vertical tab, form feed,
carriage return), with A-Z lower-cased. Words are hashed by a polynomial over their bytes modulo
2**64, taken from prefix sums, so no Python string is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are hashed in blocks of about so many bytes; a longer text makes a block of its own.
BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACES = np.zeros(256, bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True
_LENGTH = np.uint64(0xA0761D6478BD642F)
#: What each byte counts as in a hash: more than 0, so that a NUL makes a difference too.
_PLAIN = np.arange(1, 257, dtype=np.uint64)
_LOWER = _PLAIN.copy()
_LOWER[ord("A") : ord("Z") + 1] += 32
_powers: dict[int, np.ndarray] = {}


@dataclass
class Words:
    """The words of consecutive texts; text i has the words from first[i] to first[i + 1]."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power(base: int, count: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64; kept for the usual block size."""
    if base not in _powers or len(_powers[base]) < count:
        steps = np.full(max(count, BLOCK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        powers = np.multiply.accumulate(steps)
        if count > BLOCK_BYTES + 1:
            return powers
        _powers[base] = powers
    return _powers[base]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts on end, and where each begins; a null text counts as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts holding about `size` bytes each."""
    _, offsets = text_bytes(column)
    start = 0
    while start < len(column):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1)
        yield start, min(end, len(column))
        start = end


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = _PLAIN) -> np.ndarray:
    """A hash for each span of bytes; ``values`` says what each byte counts as."""
    count = len(data)
    sums = np.zeros(count + 1, np.uint64)
    np.cumsum(values[data] * _power(_BASE, count + 1)[:count], out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _power(_INVERSE, count + 1)[starts]
    return mixed(hashes + (ends - starts).astype(np.uint64) * _LENGTH)


def split_words(column: pa.Array) -> Words:
    """The words of every text of one block, in order."""
    data, offsets = text_bytes(column)
    count = len(data)
    inside = np.zeros(count + 2, bool)
    np.logical_not(_SPACES[data], out=inside[1:-1])
    opens, closes = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    cuts = offsets[(offsets > 0) & (offsets < count)]
    opens[cuts] = inside[cuts + 1]
    closes[cuts - 1] = inside[cuts]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(span_hashes(data, starts, ends, _LOWER), np.searchsorted(starts, offsets), starts, ends, data)
