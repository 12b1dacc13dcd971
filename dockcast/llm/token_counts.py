"""Token counts of whole texts, without keeping the tokens.

Texts are encoded in blocks balanced by bytes, so one batch of long texts takes no more memory
than one of short texts, and long texts are split at safe boundaries (see ``subwords``).
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from dockcast.llm import words
from dockcast.llm.common import read
from dockcast.llm.subwords import PieceEncoder, tokenizer_file

TOKEN_LIMIT = 4096


def count_tokens(docs: DataFrame, model_file: str, limit: int = TOKEN_LIMIT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_bytes`` (UTF-8), ``n_tokens`` under the
    sentencepiece model and ``over_limit`` (more than ``limit`` tokens).

    A null text counts as empty and has no tokens; repeated rows are counted each. Other columns
    of ``docs`` are not read.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        encoder = PieceEncoder(lambda texts: [array("I", x).tobytes() for x in model.encode(texts, num_threads=1)], strip_space=True)
        for batch in batches:
            for start, end in words.blocks(batch.column(1)):
                part = batch.slice(start, end - start)
                tokens = encoder.counts(part.column(1))
                n_bytes = np.diff(words.text_bytes(part.column(1))[1])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(n_bytes), pa.array(tokens), pa.array(tokens > limit)], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    rows = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))
    return rows.mapInArrow(count, f"doc_id {rows.dtypes[0][1]}, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents under the 32k sentencepiece vocabulary."""
    return count_tokens(read(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model", tokenizer_dir))
