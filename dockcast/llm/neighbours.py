"""Approximate nearest neighbours by cross-polytope hashing.

Each table applies a pseudo-rotation, three rounds of random signs and a Hadamard transform, and
assigns a unit vector to the nearest signed axis. A query probes, in every table, the axes its
rotation is closest to, and the vectors found there are ranked by their exact cosine.

Vectors and probes meet in a shuffle by table and axis. Equal vectors are reduced to the few with
the smallest ids before, since no others can be among the nearest, and buckets that still are large
are cut into blocks, each of which sees all probes of its bucket.

A query that meets fewer vectors than it asks for is compared with all vectors instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockcast.llm.common import read, stored

NEAREST = 5
TABLES, PROBES = 12, 8
#: Vectors of one block of a bucket.
BLOCK_VECTORS = 20_000
QUERY_EVERY = 50
_QUERIES_AT_ONCE = 512
#: More than two ways of computing one cosine can differ by.
_ROUNDING = 1e-9


def rotated(x: np.ndarray, table: int) -> np.ndarray:
    """Rows of ``x``, padded with zeros to a power of two, under the rotation of ``table``."""
    size = 1 << max(0, x.shape[1] - 1).bit_length()
    signs = np.random.default_rng([table, size]).choice([-1.0, 1.0], (3, size))
    x = np.pad(x, ((0, 0), (0, size - x.shape[1])))
    for flip in signs:
        x, half = x * flip, 1
        while half < size:
            pairs = x.reshape(len(x), -1, 2, half)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(x), size)
            half *= 2
    return x


def nearest_axes(x: np.ndarray, table: int, count: int) -> np.ndarray:
    """The ``count`` nearest signed axes of each row, nearest first."""
    turned = rotated(x, table)
    return np.argsort(-np.concatenate([turned, -turned], 1), 1, kind="stable")[:, :count]


def _hashed(vectors: DataFrame, tables: int, probes: int) -> DataFrame:
    """A row for each table and probed axis of every vector; vectors of different lengths never
    share a bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.asarray(batch.column(1).value_lengths())
            for size in np.unique(lengths).tolist():
                rows = np.flatnonzero(lengths == size)
                own = batch.take(pa.array(rows))
                x = np.asarray(own.column(1).flatten(), np.float64).reshape(len(rows), size)
                for table in range(tables):
                    axes = nearest_axes(x, table, min(probes, 2 * size))
                    for k in range(axes.shape[1]):
                        bucket = (size * tables + table) * (4 * size) + axes[:, k]
                        yield pa.RecordBatch.from_arrays([pa.array(bucket, pa.int64()), own.column(0), own.column(1)], ["bucket", "id", "vector"])

    return vectors.mapInArrow(run, "bucket long, id long, vector array<double>")


def cosines(query: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Cosines of one vector with many, each by the same steps wherever it stands."""
    return (others * query).sum(1) / (np.sqrt((others * others).sum(1)) * np.sqrt((query * query).sum()))


def _ranked(count: int):
    def rank(table: pa.Table) -> pa.Table:
        """The ``count`` nearest vectors of a block for each query that probes it."""
        table = table.combine_chunks()
        asks = np.asarray(table["asks"])
        ids = np.asarray(table["id"])
        flat = np.asarray(table["vector"].combine_chunks().flatten())
        x = flat.reshape(len(ids), -1)
        theirs, others, own, queries = ids[~asks], x[~asks], ids[asks], x[asks]
        out: tuple[list, list, list] = ([], [], [])
        unit = others / np.linalg.norm(others, axis=1, keepdims=True)
        for start in range(0, len(own) if len(theirs) else 0, _QUERIES_AT_ONCE):
            near = queries[start : start + _QUERIES_AT_ONCE] @ unit.T
            near /= np.linalg.norm(queries[start : start + _QUERIES_AT_ONCE], axis=1, keepdims=True)
            last = min(count + 1, len(theirs))  # one more, since the query may be among them
            least = -np.partition(-near, last - 1, 1)[:, last - 1] - _ROUNDING
            for query, vector, scores, bound in zip(own[start:], queries[start:], near, least, strict=False):
                at = np.flatnonzero((scores >= bound) & (theirs != query))
                score = cosines(vector, others[at])
                best = np.lexsort((theirs[at], -score))[:count]
                out[0].extend([query] * len(best))
                out[1].extend(theirs[at][best])
                out[2].extend(score[best])
        return pa.table({"query_id": pa.array(out[0], pa.int64()), "vec_id": pa.array(out[1], pa.int64()), "score": pa.array(out[2], pa.float64())})

    return rank


def usable(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, vector) of the rows that can be compared: no null, zero, empty or non-finite vector and
    no null id. Rows that repeat both id and vector count once."""
    rows = vectors.select(vectors[id_col].cast("long").alias("id"), vectors[vector_col].cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda v: v != 0))


def _nearest_met(placed: DataFrame, asking: DataFrame, count: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``count`` nearest of the vectors that share a bucket with
    each query. Both inputs have bucket, id and vector."""
    blocks = placed.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias("blocks"))
    held = placed.join(blocks, "bucket").select("bucket", F.pmod(F.xxhash64("id"), "blocks").alias("block"), F.lit(False).alias("asks"), "id", "vector")
    asked = asking.join(blocks, "bucket")
    asked = asked.select("bucket", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), F.lit(True).alias("asks"), "id", "vector")
    found = held.union(asked).groupBy("bucket", "block").applyInArrow(_ranked(count), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def nearest(queries: DataFrame, vectors: DataFrame, count: int = NEAREST, tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``count`` nearest vectors found for each query, by
    cosine, ties to the smaller id; a vector is never its own neighbour. Both inputs have id and
    vector, as ``usable`` gives them. A query that finds nothing has no rows."""
    same = Window.partitionBy("vector").orderBy("id")
    few = vectors.withColumn("n", F.dense_rank().over(same)).where(F.col("n") <= count + 1).drop("n").distinct()
    placed = stored(_hashed(few, tables, 1), "hashed")
    queries = queries.distinct()
    met = stored(_nearest_met(placed, _hashed(queries, tables, probes), count), "met")
    lacking = queries.join(met.where(F.col("rank") == count), queries["id"] == met["query_id"], "left_anti")
    if lacking.isEmpty():
        return met
    size = F.size("vector").cast("long")
    # Every vector is once in the first table; there all of one length make up one bucket.
    every = placed.where(F.expr(f"bucket div (4 * size(vector)) % {tables} = 0")).withColumn("bucket", size)
    searched = _nearest_met(every, lacking.select(size.alias("bucket"), "id", "vector"), count)
    return met.join(lacking.select(F.col("id").alias("query_id")).distinct(), "query_id", "left_anti").union(searched)


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = usable(read(spark, tables_dir, "embeddings"))
    return nearest(vectors.where(F.col("id") % QUERY_EVERY == 0), vectors)
