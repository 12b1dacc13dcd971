"""Near-duplicate documents by MinHash with banding, confirmed on whole shingle sets.

A document's set holds its distinct runs of five words, as 64-bit hashes. Documents with equal
sets are one class from the start. 128 universal hash minima per class, in 32 bands of 4, bring
together classes that may be alike: at the similarity asked for, a pair misses every band about
once in 200,000. Only classes with a band in common with another are compared. They are compared
within the connected components of the band graph: first by signature, then, where the signatures
agree well enough, on the full sets. Components of the confirmed links are the groups.

Large components are cut into blocks of a bounded number of shingles, and every pair of blocks is
a group of its own; within a group, documents that are linked already are not compared again, so
what comes out is a spanning forest and never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.llm import words
from dockcast.llm.common import read, stored
from dockcast.llm.components import connected_components
from dockcast.operators.joins import left_join_non_null, sized_broadcast

SHINGLE_WORDS = 5
PERCENT = 75
BANDS, ROWS = 32, 4
#: Least share of equal minima at which sets are compared: five standard deviations under 0.75.
SIGNATURE_SHARE = 0.55
#: Shingles of one block of a large component, or of small components that share a task.
BLOCK_SHINGLES = 1 << 20

_random = np.random.default_rng(20240229)
_MULTIPLY = _random.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1)
_ADD = _random.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)
_PLACES = _random.integers(0, 1 << 63, max(SHINGLE_WORDS, ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted set of each text. A text of fewer than five words is one shingle; a text
    without words has an empty set."""
    for start, end in words.blocks(column):
        found = words.split_words(column.slice(start, end - start))
        hashes, first = found.hashes, found.first
        count = max(0, len(hashes) - SHINGLE_WORDS + 1)
        runs = words.mixed(sum((hashes[k : k + count] * _PLACES[k] for k in range(SHINGLE_WORDS)), np.zeros(count, np.uint64)))
        for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            if b - a >= SHINGLE_WORDS:
                yield np.unique(runs[a : b - SHINGLE_WORDS + 1])
            elif b > a:
                yield words.mixed(np.array([(hashes[a:b] * _PLACES[: b - a]).sum() + np.uint64(b - a)]))
            else:
                yield np.zeros(0, np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The minima of a set under all hash functions; sets are taken a part at a time."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    parts = [(low[k : k + 4096, None] * _MULTIPLY + _ADD).min(0) for k in range(0, len(low), 4096)]
    return np.min(parts, axis=0)


def _bands(minima: np.ndarray) -> np.ndarray:
    rows = minima.reshape(BANDS, ROWS).astype(np.uint64)
    return words.mixed((rows * _PLACES[:ROWS]).sum(1) + np.arange(BANDS, dtype=np.uint64))


def sketches(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, key_a, key_b, bands): the keys are equal just for equal sets, and null
    for empty ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, bands = [], ([], []), []
            for shingles in shingle_sets(batch.column(1)):
                sizes.append(len(shingles))
                for key, factor in zip(keys, _PLACES, strict=False):
                    key.append(int(words.mixed(shingles * factor).sum().view(np.int64)) if len(shingles) else None)
                bands.append(_bands(signature(shingles)).view(np.int64) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), *(pa.array(k, pa.int64()) for k in keys), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "key_a", "key_b", "bands"],
            )

    return docs.mapInArrow(run, f"doc_id {docs.dtypes[0][1]}, n_shingles long, key_a long, key_b long, bands array<long>")


def _sets(docs: DataFrame) -> DataFrame:
    """(id, shingles, minima) as bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in words.blocks(batch.column(1)):
                part = batch.slice(start, end - start)
                sets = list(shingle_sets(part.column(1)))
                minima = [signature(s).astype(np.uint16).tobytes() if len(s) else b"" for s in sets]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([s.tobytes() for s in sets], pa.binary()), pa.array(minima, pa.binary())], ["id", "shingles", "minima"])

    return docs.mapInArrow(run, f"id {docs.dtypes[0][1]}, shingles binary, minima binary")


def alike(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets are as similar as asked for."""
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= PERCENT * (len(a) + len(b) - common)


def spanning_links(sets: list[np.ndarray], minima: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect what all links between the sets would connect: from each set of a group to
    one of them, since stars need fewer steps than chains to become components."""
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    sizes, minima = np.array([len(sets[i]) for i in order]), minima[order]
    group = np.arange(len(order))
    for i in range(1, len(order)):
        low = int(np.searchsorted(sizes[:i], sizes[i] * PERCENT / 100 - 1))
        shares = (minima[low:i] == minima[i]).mean(1)
        near = low + np.flatnonzero(shares >= SIGNATURE_SHARE)
        for j in near[np.argsort(-shares[near - low], kind="stable")].tolist():
            if group[i] != group[j] and alike(sets[order[i]], sets[order[j]]):
                group[group == group[i]] = group[j]
    return [(order[i], order[k]) for i, k in enumerate(group.tolist()) if i != k]


def _compare(table: pa.Table) -> pa.Table:
    """Confirmed links among the classes of one group, component by component."""
    out: tuple[list, list] = ([], [])
    table = table.combine_chunks()
    components = np.asarray(table["component"])
    by_component = np.argsort(components, kind="stable")
    for own in np.split(by_component, np.flatnonzero(np.diff(components[by_component])) + 1):
        rows = table.take(pa.array(own))
        sets = [np.frombuffer(x.as_py(), np.uint64) for x in rows["shingles"]]
        minima = np.frombuffer(b"".join(x.as_py() for x in rows["minima"]), np.uint16).reshape(len(sets), -1)
        for i, j in spanning_links(sets, minima):
            out[0].append(rows["id"][i].as_py())
            out[1].append(rows["id"][j].as_py())
    return pa.table({"a": pa.array(out[0], pa.int64()), "b": pa.array(out[1], pa.int64())})


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    that links lead to, its own included) and ``kept`` (whether that is its own).

    A text that is null or holds no word is linked with nothing. A row whose id is null can't be
    named by others: it has no component and is kept. Rows that repeat an id are judged by their
    own texts. Ids are integers.
    """
    texts = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text"))
    sketched = stored(sketches(texts), "sketches")
    named = sketched.where("key_a is not null and doc_id is not null")
    classes = stored(named.groupBy("key_a", "key_b").agg(F.min("doc_id").alias("id"), F.any_value("n_shingles").alias("size"), F.any_value("bands").alias("bands")), "classes")

    in_bands = classes.select("id", F.explode("bands").alias("band"))
    leads = in_bands.groupBy("band").agg(F.min("id").alias("lead"), F.max("id").alias("last")).where("lead < last").drop("last")
    maybe = connected_components(in_bands.join(leads, "band").select(F.col("id").alias("a"), F.col("lead").alias("b")))

    sized = maybe.join(classes.select("id", "size").groupBy("id").agg(F.sum("size").alias("size")), "id")
    weights = stored(sized.groupBy("component").agg(F.sum("size").alias("total")), "weights")
    n_shared = int((weights.where(F.col("total") <= BLOCK_SHINGLES).agg(F.sum("total")).first()[0] or 0) // BLOCK_SHINGLES) + 1
    blocks = F.ceil(F.col("total") / BLOCK_SHINGLES)
    others = F.explode(F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: (k != F.col("block")) | (F.col("blocks") == 1)))
    placed = (
        maybe.join(weights, "component")
        .select("id", "component", blocks.alias("blocks"), F.pmod(F.xxhash64("id"), blocks).alias("block"))
        .select("id", "component", "blocks", "block", others.alias("other"))
        .select(
            "id",
            "component",
            (F.col("blocks") > 1).alias("alone"),
            F.when(F.col("blocks") > 1, F.col("component")).otherwise(F.pmod(F.xxhash64("component"), F.lit(n_shared))).alias("place"),
            F.least("block", "other").alias("i"),
            F.greatest("block", "other").alias("j"),
        )
    )
    members = maybe.select(F.col("id").alias("doc_id"))
    sets = _sets(texts.join(sized_broadcast(members), "doc_id", "left_semi")).where("length(shingles) > 0").dropDuplicates(["id", "minima"])
    links = placed.join(sets, "id").groupBy("alone", "place", "i", "j").applyInArrow(_compare, "a long, b long")
    groups = connected_components(links)

    by_key = classes.select("key_a", "key_b", "id").join(groups, "id", "left").select("key_a", "key_b", F.coalesce("component", "id").alias("component"))
    found = left_join_non_null(sketched.drop("bands"), by_key, ["key_a", "key_b"])
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(read(spark, tables_dir, "documents"))
