"""Subword tokens of whole texts, encoding every distinct piece of text only once.

Texts are cut at safe boundaries: before a single space between two words, where neither a
byte-level tokenizer with the usual word pattern nor a sentencepiece model whose pieces hold
spaces only in front ever makes a token that spans the cut. The tokens of the pieces on end are
then those of the whole text, and equal pieces need encoding once.
"""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from dockcast.llm import words

#: Distinct pieces whose tokens a task remembers; beyond that it starts afresh.
CACHE_PIECES = 250_000
_SPACE = 0x20
#: Bytes that may belong to white space or to the sentencepiece space sign: no cut beside them.
_NOT_BEFORE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E), 0x81])
_NOT_AFTER = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E), 0xC2, 0xE1, 0xE2, 0xE3])


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def cut_pieces(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all texts, where each piece begins (with the end of the last), and the first
    piece of each text (with the number of pieces). An empty text has no piece."""
    data, offsets = words.text_bytes(column)
    if not len(data):
        return data, np.zeros(1, np.int64), np.zeros(len(column) + 1, np.int64)
    cut = np.zeros(len(data), bool)
    cut[1:-1] = (data[1:-1] == _SPACE) & ~_NOT_BEFORE[data[:-2]] & ~_NOT_AFTER[data[2:]]
    ends = offsets[1:-1][offsets[1:-1] < len(data)]
    cut[ends[ends > 0] - 1] = False  # a space that ends a text stays with its word
    cut[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(cut)
    return data, np.append(starts, len(data)), np.searchsorted(starts, offsets)


class PieceEncoder:
    """Encodes blocks of texts through ``encode``, which gives the ids of each string as 32-bit bytes.

    ``strip_space`` leaves out the space that a piece begins with, for models that put one in
    front of every text themselves. What is known is kept in flat arrays, sorted by hash, since
    an object for each piece would take several times the memory.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], strip_space: bool) -> None:
        self.encode, self.strip_space = encode, strip_space
        self._forget()

    def _forget(self) -> None:
        self.keys, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self.begins = self.sizes = np.zeros(0, np.int64)

    def _learn(self, keys: np.ndarray, begins: np.ndarray, ends: np.ndarray, data: np.ndarray) -> None:
        """Encodes the pieces whose hashes (sorted) are not known yet."""
        spot = np.searchsorted(self.keys, keys)
        new = np.ones(len(keys), bool)
        inside = spot < len(self.keys)
        new[inside] = self.keys[spot[inside]] != keys[inside]
        whole = data.tobytes()
        encoded = self.encode([whole[i:j].decode("utf-8") for i, j in zip(begins[new].tolist(), ends[new].tolist(), strict=True)])
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        self.begins = np.insert(self.begins, spot[new], len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes = np.insert(self.sizes, spot[new], sizes)
        self.keys = np.insert(self.keys, spot[new], keys[new])
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(encoded), np.uint32)])

    def _places(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Where each piece of the texts is known, and the first piece of each text."""
        data, starts, first = cut_pieces(column)
        lead = np.zeros(len(starts) - 1, np.int64)
        if self.strip_space and len(lead):
            lead += 1
            lead[first[:-1][first[:-1] < first[1:]]] = 0
        keys, at, place = np.unique(words.span_hashes(data, starts[:-1] + lead, starts[1:]), return_index=True, return_inverse=True)
        if len(self.keys) > CACHE_PIECES:
            self._forget()
        self._learn(keys, (starts[:-1] + lead)[at], starts[1:][at], data)
        return np.searchsorted(self.keys, keys)[place], first

    def counts(self, column: pa.Array) -> np.ndarray:
        """The number of tokens of each text."""
        place, first = self._places(column)
        return np.diff(np.concatenate([[0], np.cumsum(self.sizes[place])])[first])

    def tokens(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts on end, and where each text begins (with the end of the last)."""
        place, first = self._places(column)
        sizes = self.sizes[place]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return self.ids[np.repeat(self.begins[place] - ends[:-1], sizes) + np.arange(ends[-1])], ends[first]
