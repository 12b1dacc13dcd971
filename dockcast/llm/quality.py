"""Text quality by a regularised quadratic discriminant over document statistics.

Each text is described by a few transformed statistics of its bytes and words. Either class of
labelled texts gets a mean and a covariance, shrunk towards its diagonal; a text's score is the
probability of the good class from the difference of the two Mahalanobis log densities, computed
with Cholesky factors that are made once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.llm import words
from dockcast.llm.common import id_fold, read, stored

SHRINKAGE = 0.1
FOLDS, HELD_OUT = 3, 1
THRESHOLD = 0.5
_BYTES = np.arange(256)
#: Kinds of bytes whose shares of a text are statistics.
_KINDS = np.stack([
    np.isin(_BYTES, np.frombuffer(b"#$%&*+<=>@\\^_`{|}~", np.uint8)),
    np.isin(_BYTES, np.frombuffer(b"!?", np.uint8)),
    np.isin(_BYTES, np.frombuffer(b".,;:'\"()-", np.uint8)),
    (_BYTES >= ord("A")) & (_BYTES <= ord("Z")),
    (_BYTES >= ord("0")) & (_BYTES <= ord("9")),
    _BYTES >= 0x80,
    np.isin(_BYTES, [0x09, 0x0A, 0x0D]),
]).astype(float)
N_STATISTICS = len(_KINDS) + 5


def statistics(column: pa.Array) -> np.ndarray:
    """One row of statistics per text: log shares of byte kinds, log numbers of words, word
    length, variety of words, share of the commonest word and of words that repeat the last."""
    out = np.zeros((len(column), N_STATISTICS))
    for start, end in words.blocks(column):
        part = column.slice(start, end - start)
        data, offsets = words.text_bytes(part)
        found = words.split_words(part)
        for i in range(end - start):
            text, own = data[offsets[i] : offsets[i + 1]], found.hashes[found.first[i] : found.first[i + 1]]
            n = max(1, len(own))
            times = np.unique(own, return_counts=True)[1] if len(own) else np.ones(1)
            out[start + i] = [
                *np.log((_KINDS @ np.bincount(text, minlength=256) + 0.5) / (len(text) + 50)),
                np.log(n),
                np.log((len(text) + 1) / n),
                np.log(len(times)) - 0.8 * np.log(n),
                np.log((times.max() + 0.5) / (n + 10)),
                np.log((np.count_nonzero(own[1:] == own[:-1]) + 0.5) / (n + 10)),
            ]
    return out


@dataclass
class Discriminant:
    """Means, inverse Cholesky factors and log scales of the classes 0 and 1."""

    means: np.ndarray
    inverses: np.ndarray
    constants: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of statistics."""
        logs = [c - 0.5 * (((x - m) @ v.T) ** 2).sum(1) for m, v, c in zip(self.means, self.inverses, self.constants, strict=True)]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))


@dataclass
class Constant:
    """Stands in where labels of only one class, or none, are known."""

    score: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        return np.full(len(x), self.score)


def describe(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, statistics) for every row; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = statistics(batch.column(1))
            lists = pa.FixedSizeListArray.from_arrays(pa.array(flat.ravel()), N_STATISTICS).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["doc_id", "statistics"])

    rows = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.dtypes[0][1]}, statistics array<double>")


def fit(described: DataFrame, labels: DataFrame, label_col: str = "quality", shrinkage: float = SHRINKAGE) -> Discriminant | Constant:
    """A discriminant from all labelled rows. Each task sums up its rows, so only counts, sums
    and products of the statistics reach the driver. Labels other than 0 and 1 are not used."""
    size = 1 + N_STATISTICS + N_STATISTICS**2

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, size))
        for batch in batches:
            x = np.asarray(batch.column(1).flatten()).reshape(-1, N_STATISTICS)
            label = np.asarray(batch.column(0))
            for k in (0, 1):
                own = x[label == k]
                sums[k] += np.concatenate([[len(own)], own.sum(0), (own.T @ own).ravel()])
        yield pa.RecordBatch.from_arrays([pa.array([0, 1], pa.int32()), pa.array(list(sums))], ["label", "sums"])

    known = labels.select("doc_id", F.col(label_col).cast("int").alias("label")).where("label in (0, 1)").distinct()
    rows = described.join(known, "doc_id").select("label", "statistics").mapInArrow(moments, "label int, sums array<double>")
    total = rows.select("label", F.posexplode("sums")).groupBy("label", "pos").agg(F.sum("col").alias("sum")).collect()
    sums = np.zeros((2, size))
    for row in total:
        sums[row["label"], row["pos"]] = row["sum"]
    counts = sums[:, 0]
    if min(counts) < 2:
        return Constant(counts[1] / counts.sum() if counts.sum() else 0.5)
    means = sums[:, 1 : 1 + N_STATISTICS] / counts[:, None]
    second = sums[:, 1 + N_STATISTICS :].reshape(2, N_STATISTICS, N_STATISTICS) / counts[:, None, None]
    inverses, constants = [], []
    for k in (0, 1):
        covariance = second[k] - np.outer(means[k], means[k])
        diagonal = np.diag(np.maximum(np.diag(covariance), 0) + 1e-3)
        factor = np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * diagonal + 1e-6 * np.eye(N_STATISTICS))
        inverses.append(np.linalg.inv(factor))
        constants.append(np.log(counts[k] / counts.sum()) - np.log(np.diag(factor)).sum())
    return Discriminant(means, np.array(inverses), np.array(constants))


def score(described: DataFrame, model: Discriminant | Constant) -> DataFrame:
    """(doc_id, score) for every described row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.asarray(batch.column(1).flatten()).reshape(-1, N_STATISTICS)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scores(x))], ["doc_id", "score"])

    return described.mapInArrow(run, f"doc_id {described.dtypes[0][1]}, score double")


def keep_good(docs: DataFrame, model: Discriminant | Constant, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that the model does not reject, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = statistics(batch.column(batch.schema.get_field_index(text_col)))
            yield batch.filter(pa.array(model.scores(x) >= THRESHOLD))

    return docs.mapInArrow(run, docs.schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from the labels outside the held-out fold."""
    described = stored(describe(read(spark, tables_dir, "documents")), "statistics")
    held_out = id_fold("doc_id", FOLDS) == HELD_OUT
    model = fit(described, read(spark, tables_dir, "labels").where(~held_out))
    scored = score(described, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
