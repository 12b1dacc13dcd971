"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, tables_dir) and works on everything that the one before it kept; its
result is written and read again as the next stage's documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.llm.common import read, stored
from dockcast.llm.decontamination import contamination
from dockcast.llm.near_duplicates import near_duplicates
from dockcast.llm.packing import pack, piece_digests
from dockcast.llm.quality import describe, fit, keep_good
from dockcast.llm.secrets import mask_secrets
from dockcast.llm.subwords import tokenizer_file
from dockcast.operators.joins import sized_broadcast


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leaves out documents that the quality classifier, trained on all labels, rejects."""
    described = stored(describe(docs), "statistics")
    return keep_good(docs, fit(described, read(spark, tables_dir, "labels")))


def _without(docs: DataFrame, reject: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """``docs`` without the rows that ``reject`` gives the ids of. Rows are told apart by a number,
    since ids may repeat or be null. The numbers are stored with the rows: counted anew, they would
    depend on how many tasks read the table."""
    place = next(name for name in ("place", *(f"place_{k}" for k in range(len(docs.columns)))) if name not in docs.columns)
    placed = stored(docs.withColumn(place, F.monotonically_increasing_id()), "placed")
    rejected = stored(reject(placed, place).select(F.col("doc_id").alias(place)), "rejected")
    return placed.join(sized_broadcast(rejected), place, "left_anti").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates: the first in the table."""
    return _without(docs, lambda placed, place: near_duplicates(placed, place).where("not kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leaves out documents that hold a window of a benchmark item."""
    benchmark = read(spark, tables_dir, "benchmark")
    return _without(docs, lambda placed, place: contamination(placed, benchmark, place).where("contaminated"))


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces secrets in the texts by a mask."""
    return mask_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs the documents into sequences of 1024 tokens."""
    return piece_digests(pack(docs, tokenizer_file("byte_bpe_50k.tiktoken")))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret scan", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of ``tables_dir``; gives the packed pieces."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
