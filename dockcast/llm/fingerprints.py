"""Near-duplicate documents by SimHash fingerprints, compared through tables of pivot distances.

A text's fingerprint holds, for each of 64 bits, what most hashes of its runs of three words have
there. For every different fingerprint the Hamming distances to a number of reference fingerprints
are computed once. By the triangle inequality, two fingerprints that differ in at most three bits
have distances that differ by at most three to each reference: a pair with any larger difference is
discarded, and only the survivors are compared bit by bit.

So as not to lay every table beside every other, the bits are dealt into five blocks. Three
differing bits leave two blocks equal, so tables are compared only among fingerprints that share two
blocks. A group with very many fingerprints is cut, and every two of its cuts are compared.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.llm.common import join_by_share, read, stored
from dockcast.llm.components import connected_components

SHINGLE_WORDS = 3
SEED = 42
#: Bits in which linked fingerprints may differ.
DISTANCE = 3
BLOCKS = 5
#: A group of more fingerprints is cut into parts; and the fingerprints of small groups that share a task.
CUT, TOGETHER = 1 << 15, 1 << 18
#: Bytes of a text that are split into words at once.
SLICE = 1 << 20
_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_REFERENCES = np.random.default_rng(64).integers(0, 1 << 64, 16, np.uint64)


def shingles(text: str | None) -> Iterator[list[bytes]]:
    """All runs of three words of a text, repeats included, some at a time; a shorter text is one run."""
    data = (text or "").encode().lower()
    start, held, short = 0, [], True
    while start < len(data):
        gap = _SPACE.search(data, start + SLICE)
        end = gap.start() if gap else len(data)
        words = held + data[start:end].split()
        start = end
        if len(words) >= SHINGLE_WORDS:
            ends = np.cumsum([len(word) + 1 for word in words])
            joined, begins = b" ".join(words), [0, *ends.tolist()]
            yield [joined[a : b - 1] for a, b in zip(begins, begins[SHINGLE_WORDS:])]
            short = False
        held = words[-(SHINGLE_WORDS - 1) :]
    if short and held:
        yield [b" ".join(held)]


def fingerprint(text: str | None) -> int:
    """The bits set in more than half of all hashes; 0 for a text without words."""
    ones, total = np.zeros(64, np.int64), 0
    for runs in shingles(text):
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(SEED)), np.uint64, len(runs))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
        total += len(runs)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, print) of (id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["doc_id", "print"])

    return docs.mapInArrow(run, "doc_id long, print long")


def near_links(prints: np.ndarray, distances: np.ndarray) -> Iterator[tuple[int, int]]:
    """(i, j) for each i, with j one member of the group that i's links lead to. ``distances`` has a
    row for each reference. Whatever is linked already isn't compared again, except to find more."""
    left = np.arange(len(prints))
    while len(left):
        first, left = int(left[0]), left[1:]
        reached = [first]
        while reached and len(left):
            i = reached.pop()
            near = left
            for row in distances:
                near = near[np.abs(row[near] - row[i]) <= DISTANCE]
            near = near[np.bitwise_count(prints[near] ^ prints[i]) <= DISTANCE]
            if len(near):
                left = np.setdiff1d(left, near, assume_unique=True)
                reached += near.tolist()
                yield from ((j, first) for j in near.tolist())


def _compare(table: pa.Table) -> pa.Table:
    """Links among the fingerprints of each group in ``table``."""
    table = table.combine_chunks()
    keys, prints = table["key"].to_numpy(), table["print"].to_numpy()
    distances = table["distances"].chunk(0).flatten().to_numpy(zero_copy_only=False).reshape(len(keys), -1)
    order = np.argsort(keys, kind="stable")
    found = []
    for own in np.split(order, np.flatnonzero(np.diff(keys[order])) + 1):
        found += [(own[i], own[j]) for i, j in near_links(prints[own].view(np.uint64), distances[own].T)]
    a, b = np.array(found, np.int64).reshape(-1, 2).T
    return pa.table({"a": prints[a], "b": prints[b]})


def near_prints(prints: DataFrame) -> DataFrame:
    """(a, b): links that connect all fingerprints which differ in few enough bits. ``prints`` has
    one column, without repeats."""
    borders = [64 * k // BLOCKS for k in range(BLOCKS + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(borders, borders[1:])]
    masks = np.array([x | y for x, y in combinations(blocks, 2)], np.uint64).view(np.int64).tolist()
    shared = F.posexplode(F.array(*[F.col("print").bitwiseAND(F.lit(mask)) for mask in masks])).alias("choice", "bits")
    keyed = prints.select("print", shared).select("print", F.xxhash64("choice", "bits").alias("key"))
    groups = stored(keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "groups")
    places = (groups.where(F.col("n") <= CUT).agg(F.sum("n")).first()[0] or 0) // TOGETHER + 1

    cuts = F.ceil(F.col("n") / CUT).cast("int")
    others = F.explode(F.filter(F.sequence(F.lit(0), F.col("cuts") - 1), lambda k: (k != F.col("cut")) | (F.col("cuts") == 1)))
    distances = F.array(*[F.bit_count(F.col("print").bitwiseXOR(F.lit(other))).cast("tinyint") for other in _REFERENCES.view(np.int64).tolist()])
    alone = F.col("cuts") > 1
    placed = (
        join_by_share(keyed, groups, ["key"])
        .select("print", "key", cuts.alias("cuts"), F.pmod(F.xxhash64("print"), cuts).alias("cut"))
        .select("*", others.alias("other"))
        .select(
            "print",
            "key",
            distances.alias("distances"),
            alone.alias("alone"),
            F.when(alone, F.col("key")).otherwise(F.pmod("key", F.lit(places))).alias("place"),
            F.least("cut", "other").alias("i"),
            F.greatest("cut", "other").alias("j"),
        )
    )
    return placed.groupBy("alone", "place", "i", "j").applyInArrow(_compare, "a long, b long")


def fingerprint_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id that links lead to, its own included.

    Texts without words, null ones included, have fingerprint zero and are linked like any other. A
    row whose id is null can't name a group; it gets the smallest id of the others. Ids are integers;
    rows that repeat one are judged by their own texts.
    """
    texts = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text"))
    printed = stored(fingerprints(texts), "fingerprints")
    classes = stored(printed.groupBy("print").agg(F.min("doc_id").alias("id"), F.count("*").alias("n")), "classes")
    groups = connected_components(near_prints(classes.select("print"))).withColumnRenamed("id", "print")
    known = classes.join(groups, "print", "left").select("print", "n", "id", F.coalesce("component", "print").alias("component"))
    named = stored(known.join(known.groupBy("component").agg(F.min("id").alias("component_id")), "component").select("print", "n", "component_id"), "named")
    return join_by_share(printed, named, ["print"]).select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints and groups of all documents."""
    return fingerprint_groups(read(spark, tables_dir, "documents"))
