"""Packing documents into training sequences by minimum bin slack.

Every document becomes its token ids and an end id. Whole windows are cut off long documents;
what remains of each is a piece shorter than a window. A window takes the longest piece left and
then the multiset of other lengths that comes closest to filling it, found by a subset-sum over
bit sets and read back from the bit sets kept on the way. If no multiset fills the window, one
more piece is cut to close it, so at most the last window of a task has padding.

Each task packs its own documents, a bounded block at a time, and carries what is left into the
next block: nothing is shuffled, and the order of rows in a task decides the result, so a task
that runs again gives the same sequences.
"""

from __future__ import annotations

import base64
from array import array
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.llm import words
from dockcast.llm.common import read
from dockcast.llm.subwords import PieceEncoder, tokenizer_file

WINDOW = 1024
END_ID = 0
#: How byte-level vocabularies of this kind split a text into words before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: Pieces kept back while packing, so that lengths which fit together can meet.
HELD_PIECES = 4096


def byte_level_model(ranks_file: str) -> tiktoken.Encoding:
    """A byte-level vocabulary from its rank file; the end-of-text sign has the id after the ranks."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


@dataclass
class Piece:
    """Consecutive token ids of one document."""

    doc: object
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return (
            Piece(self.doc, self.start, self.ids[:length], self.doc_tokens),
            Piece(self.doc, self.start + length, self.ids[length:], self.doc_tokens),
        )


def fill(counts: dict[int, int], capacity: int) -> list[int]:
    """The lengths, at most ``counts[length]`` times each, whose sum is the largest up to ``capacity``."""
    reached, layers = 1, []
    mask = (1 << (capacity + 1)) - 1
    for length in sorted(counts, reverse=True):
        for _ in range(min(counts[length], capacity // length)):
            layers.append((length, reached))
            reached |= (reached << length) & mask
        if reached >> capacity:
            break
    total, chosen = reached.bit_length() - 1, []
    for length, before in reversed(layers):
        if not before >> total & 1:
            chosen.append(length)
            total -= length
    return chosen


class Packer:
    """Takes pieces shorter than a window and gives full windows back."""

    def __init__(self, window: int) -> None:
        self.window, self.pieces, self.held = window, defaultdict(list), 0

    def add(self, piece: Piece) -> None:
        self.pieces[len(piece.ids)].append(piece)
        self.held += 1

    def _take(self, length: int) -> Piece:
        piece = self.pieces[length].pop()
        if not self.pieces[length]:
            del self.pieces[length]
        self.held -= 1
        return piece

    def windows(self, keep: int) -> Iterator[list[Piece]]:
        """Windows until at most ``keep`` pieces are left."""
        while self.held > keep:
            taken = [self._take(max(self.pieces))]
            gap = self.window - len(taken[0].ids)
            for length in fill({k: len(v) for k, v in self.pieces.items() if k <= gap}, gap):
                taken.append(self._take(length))
                gap -= length
            if gap and self.pieces:
                inside, rest = self._take(max(self.pieces)).cut(gap)
                taken.append(inside)
                self.add(rest)
            yield taken


def pack(docs: DataFrame, ranks_file: str, window: int = WINDOW, end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: its document and place there (``doc_id``, ``start``, ``length``,
    ``doc_tokens``), its place in the output (``sequence_id``, ``offset``) and its ``ids``.

    A null or empty text is the end id alone; repeated rows are packed each. An empty table gives
    no rows. Other columns of ``docs`` are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = byte_level_model(ranks_file)
        encoder = PieceEncoder(lambda texts: [array("I", model.encode(x, allowed_special="all")).tobytes() for x in texts], strip_space=False)
        packer, sequence = Packer(window), TaskContext.get().partitionId() << 33
        out: list[tuple] = []

        def write(taken: list[Piece]) -> None:
            nonlocal sequence
            offset = 0
            for p in taken:
                out.append((p.doc, p.start, len(p.ids), p.doc_tokens, sequence, offset, p.ids.astype("<u4").tobytes()))
                offset += len(p.ids)
            sequence += 1

        def flush() -> pa.RecordBatch:
            columns = list(zip(*out, strict=True)) or [()] * len(schema)
            out.clear()
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, schema.types, strict=True)], schema=schema)

        schema = None
        for batch in batches:
            schema = pa.schema([("doc_id", batch.schema.types[0]), *((n, pa.int64()) for n in ("start", "length", "doc_tokens", "sequence_id", "offset")), ("ids", pa.binary())])
            for start, end in words.blocks(batch.column(1)):
                part = batch.slice(start, end - start)
                tokens, first = encoder.tokens(part.column(1))
                for i, doc in enumerate(part.column(0).to_pylist()):
                    ids = np.append(tokens[first[i] : first[i + 1]], np.uint32(end_id))
                    rest = Piece(doc, 0, ids, len(ids))
                    while len(rest.ids) >= window:
                        whole, rest = rest.cut(window)
                        write([whole])
                    if len(rest.ids):
                        packer.add(rest)
                for taken in packer.windows(HELD_PIECES):
                    write(taken)
                yield flush()
        if schema is not None:
            for taken in packer.windows(0):
                write(taken)
            yield flush()

    rows = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.dtypes[0][1]}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def piece_digests(pieces: DataFrame) -> DataFrame:
    """Packed pieces with a checksum in place of their ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into windows of 1024 byte-level tokens."""
    return piece_digests(pack(read(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir)))
