"""Scoring texts with a bigram model held in a log-frequency Bloom filter.

Counts of all words and word pairs of the training texts are quantised on a logarithmic scale. An
n-gram at level q is put into a Bloom filter q times, once per level, so its level is read back by
asking for level after level until one is missing. The filter has one segment per shard of
n-grams, which its own task builds, as large as its n-grams need. The commonest n-grams of each
shard, a bounded number in all, are put into a second filter that is broadcast to every worker; what
a worker doesn't find there is asked of the whole filter, a table, once for some megabytes of text.
A pair's probability is its count smoothed towards the word's own probability.

A second, exact score adds up the words' own counts. The commonest words, a bounded number, are
looked up where a text is read; occurrences of all others are joined with the table of counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.llm import words
from dockcast.llm.common import id_fold, read, stored

FOLDS, HELD_OUT = 7, 2
#: Words looked up where texts are read; the others are joined.
COMMON_WORDS = 1 << 20
#: Levels of all n-grams together in the filter that goes to every worker: about 40 MB.
COMMON_LEVELS = 1 << 25
BITS_PER_ENTRY, PROBES = 10, 5
#: Counts at one level differ by less than this factor.
LEVEL = 1.2
#: Weight of a word's own probability, as a count added to that of the word before.
SMOOTHING = 2000.0
#: Bytes of text whose n-grams make about one shard, and n-grams gathered before they are sent on.
SHARD_BYTES = 4 << 20
GATHERED = 4 << 20
#: Bytes of text whose n-grams are looked up together in the whole filter, and the segments that one
#: task looks them up in.
PIECE_BYTES = 4 << 20
SEGMENTS_TOGETHER = 8
#: Keys that are looked up in a filter at once.
PROBED_KEYS = 1 << 18
_END = np.uint64(0x5851F42D4C957F2D)
_PAIR = np.uint64(0xD1342543DE82EF95)
_STEP = np.uint64(0x2545F4914F6CDD1D)


def tokens_of(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For blocks of texts: the range of rows, the hashes of their tokens (words, then one end),
    and where each text's tokens begin."""
    for start, end in words.blocks(column):
        found = words.split_words(column.slice(start, end - start))
        yield start, end, np.insert(found.hashes, found.first[1:], _END), found.first[:-1] + np.arange(end - start)


def pairs_of(tokens: np.ndarray) -> np.ndarray:
    """A hash for each token with the one before it; the first follows an end."""
    return words.mixed(np.concatenate([[_END], tokens[:-1]]) * _PAIR + tokens)


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, count): exact counts of all tokens by their hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def counted() -> pa.RecordBatch:
            keys, counts = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["word", "count"])

        for batch in batches:
            for _, _, tokens, _ in tokens_of(batch.column(0)):
                held.append(tokens)
                if sum(map(len, held)) >= GATHERED:
                    yield counted()
        if held:
            yield counted()

    return texts.mapInArrow(run, "word long, count long").groupBy("word").agg(F.sum("count").alias("count"))


def _sharded(texts: DataFrame, shards: int) -> DataFrame:
    """(shard, kind, keys, counts): n-grams as 32-bit keys within their shard, counted per task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def sent() -> Iterator[pa.RecordBatch]:
            tokens = np.concatenate(held)
            held.clear()
            for kind, grams in enumerate((tokens, pairs_of(tokens))):
                keys, counts = np.unique(grams, return_counts=True)
                cuts = np.searchsorted(shard_of(keys, shards), np.arange(shards + 1))
                low, counts = keys.astype(np.uint32), counts.astype(np.uint32)
                own = [(s, a, b) for s, a, b in zip(range(shards), cuts[:-1].tolist(), cuts[1:].tolist(), strict=True) if b > a]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([s for s, _, _ in own], pa.int32()), pa.array([kind] * len(own), pa.int32()), pa.array([low[a:b].tobytes() for _, a, b in own], pa.binary()), pa.array([counts[a:b].tobytes() for _, a, b in own], pa.binary())],
                    ["shard", "kind", "keys", "counts"],
                )

        for batch in batches:
            for _, _, tokens, _ in tokens_of(batch.column(0)):
                held.append(tokens)
                if sum(map(len, held)) >= GATHERED:
                    yield from sent()
        if held:
            yield from sent()

    return texts.mapInArrow(run, "shard int, kind int, keys binary, counts binary")


def shard_of(grams: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each hash; grows with the hash."""
    return ((grams >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)


#: The least count at each level from 1 on, and the mean of the counts at each level from 0 on.
LEVEL_STARTS = np.unique(np.ceil(LEVEL ** np.arange(150.0)))
LEVEL_COUNTS = np.concatenate([[0.0], (LEVEL_STARTS[:-1] + LEVEL_STARTS[1:] - 1) / 2])


def levels_of(counts: np.ndarray) -> np.ndarray:
    return np.searchsorted(LEVEL_STARTS, counts, "right")


def _hashes(keys: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Two hashes of (key, level); the places of its bits are those of the first plus multiples of the second."""
    first = words.mixed(keys.astype(np.uint64) * _STEP + np.uint64(level))
    return first, words.mixed(first + _STEP)


def _place(hashes: np.ndarray, size: np.ndarray | np.uint64) -> np.ndarray:
    """A place among ``size`` bits for each hash."""
    return (hashes >> np.uint64(32)) * size >> np.uint64(32)


def _filter_of(keys: np.ndarray, levels: np.ndarray) -> bytes:
    """A segment that holds each key at all levels up to its own."""
    bits = np.zeros(max(64, -(-int(levels.sum()) * BITS_PER_ENTRY // 8) * 8), bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        hashes, step = _hashes(keys[levels >= level], level)
        for _ in range(PROBES):
            bits[_place(hashes, np.uint64(len(bits)))] = True
            hashes += step
    return np.packbits(bits).tobytes()


def _segment(table: pa.Table, shards: int) -> pa.Table:
    """The filter's segment for the n-grams of one shard, and one for the commonest of them."""
    keys, counts = [], []
    for kind in (0, 1):
        own = table.filter(pc.equal(table["kind"], kind))
        if len(own):
            all_keys = np.concatenate([np.frombuffer(x.as_py(), np.uint32) for x in own["keys"]])
            all_counts = np.concatenate([np.frombuffer(x.as_py(), np.uint32) for x in own["counts"]])
            distinct, place = np.unique(all_keys, return_inverse=True)
            keys.append(distinct)
            counts.append(np.bincount(place, all_counts))
    keys, levels = np.concatenate(keys), levels_of(np.concatenate(counts))
    order = np.argsort(-levels, kind="stable")
    common = order[np.cumsum(levels[order]) <= COMMON_LEVELS // shards]
    return pa.table({"shard": pa.array([table["shard"][0].as_py()], pa.int32()), "bits": [_filter_of(keys, levels)], "common": [_filter_of(keys[common], levels[common])]})


class CountFilter:
    """Quantised counts of n-grams, read by repeated membership probes."""

    def __init__(self, segments: dict[int, bytes], shards: int) -> None:
        parts = [segments.get(s, bytes(8)) for s in range(shards)]
        self.shards = shards
        self.sizes = np.array([len(x) * 8 for x in parts], np.uint64)
        self.begins = np.concatenate([[0], np.cumsum(self.sizes)[:-1]]).astype(np.uint64)
        self.data = np.frombuffer(b"".join(parts), np.uint8)

    def counts(self, grams: np.ndarray) -> np.ndarray:
        """About how often each n-gram occurs; 0 if it isn't in the filter."""
        return LEVEL_COUNTS[self.levels(shard_of(grams, self.shards).astype(np.int64), grams.astype(np.uint32))]

    def levels(self, shard: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """The level of each key in the segment of its shard. A key takes a hundred bytes while it is
        looked up, so some are at a time."""
        level = np.zeros(len(keys), np.uint8)
        for start in range(0, len(keys), PROBED_KEYS):
            end = start + PROBED_KEYS
            level[start:end] = self._levels(shard[start:end], keys[start:end])
        return level

    def _levels(self, shard: np.ndarray, keys: np.ndarray) -> np.ndarray:
        level, left = np.zeros(len(keys), np.uint8), np.arange(len(keys))
        sizes, begins = self.sizes[shard], self.begins[shard]
        for k in range(1, len(LEVEL_COUNTS)):
            hashes, step = _hashes(keys[left], k)
            for _ in range(PROBES):
                at = begins[left] + _place(hashes, sizes[left])
                inside = (self.data[at >> np.uint64(3)] << (at & np.uint64(7)).astype(np.uint8) & 128).astype(bool)
                left, step = left[inside], step[inside]
                hashes = hashes[inside] + step
            if not len(left):
                break
            level[left] = k
        return level


class LookedUp:
    """Quantised counts of the n-grams of a few texts: those known to every worker, and the others as
    they came back from the whole filter."""

    def __init__(self, grams: np.ndarray, known: np.ndarray, asked: np.ndarray) -> None:
        self.grams, self.levels = grams, known.copy()
        self.levels[known == 0] = asked

    def counts(self, grams: np.ndarray) -> np.ndarray:
        return LEVEL_COUNTS[self.levels[np.searchsorted(self.grams, grams)]]


def count_filter(texts: DataFrame) -> tuple[DataFrame, int]:
    """(shard, bits, common): the filter's segments over all words and pairs of ``texts`` (one
    column), and the number of shards."""
    size = texts.agg(F.sum(F.octet_length(texts.columns[0]))).first()[0] or 0
    shards = max(8, size // SHARD_BYTES)
    return stored(_sharded(texts, shards).groupBy("shard").applyInArrow(lambda table: _segment(table, shards), "shard int, bits binary, common binary"), "filter"), shards


def _grams_of(column: pa.Array) -> np.ndarray:
    """All different n-grams that scoring the texts asks for, in order."""
    found = [np.array([_END])]
    for _, _, tokens, _ in tokens_of(column):
        found += [tokens, pairs_of(tokens)]
    grams = np.sort(np.concatenate(found))  # many times faster than np.unique without counts
    return grams[np.append(True, grams[1:] != grams[:-1])]


def _packed(batch: pa.RecordBatch) -> bytes:
    """Rows as compressed bytes, since they are stored and shuffled once."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpacked(rows: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(rows.as_buffer()).read_next_batch()


def _pieces(rows: DataFrame, common: Broadcast, shards: int) -> DataFrame:
    """(piece, rows, known): the rows, some at a time, under a number, with the levels of their n-grams
    that every worker knows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece = TaskContext.get().partitionId() << 33
        for batch in batches:
            for start, end in words.blocks(batch.column(1), PIECE_BYTES):
                own = batch.slice(start, end - start)
                grams = _grams_of(own.column(1))
                known = common.value.levels(shard_of(grams, shards).astype(np.int64), grams.astype(np.uint32)).astype(np.uint8)
                known = pa.record_batch({"known": known})
                yield pa.RecordBatch.from_arrays([pa.array([piece]), pa.array([_packed(own)]), pa.array([_packed(known)])], ["piece", "rows", "known"])
                piece += 1

    return stored(rows.mapInArrow(run, "piece long, rows binary, known binary"), "pieces")


def _looked_up(pieces: DataFrame, segments: DataFrame, shards: int) -> DataFrame:
    """``pieces`` with ``levels``: those of each piece's other n-grams, in order, in parts."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, rows, known in zip(*batch.columns, strict=True):
                grams = _grams_of(_unpacked(rows).column(1))[_unpacked(known).column(0).to_numpy() == 0]
                shard = shard_of(grams, shards)
                parts, begins = np.unique(shard // np.uint64(SEGMENTS_TOGETHER), return_index=True)
                low, place = grams.astype(np.uint32), (shard % np.uint64(SEGMENTS_TOGETHER)).astype(np.uint8)
                cuts = list(pairwise([*begins.tolist(), len(grams)]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(parts.astype(np.int32)), pa.array([piece.as_py()] * len(cuts), pa.int64()), pa.array([low[a:b].tobytes() for a, b in cuts], pa.binary()), pa.array([place[a:b].tobytes() for a, b in cuts], pa.binary())],
                    ["part", "piece", "keys", "places"],
                )

    def answer(asked: pa.Table, held: pa.Table) -> pa.Table:
        model = CountFilter({s % SEGMENTS_TOGETHER: bits for s, bits in zip(held["shard"].to_pylist(), held["bits"].to_pylist(), strict=True)}, SEGMENTS_TOGETHER)
        levels: list[bytes] = []
        for start in range(0, len(asked), 256):
            some = asked.slice(start, 256)
            keys, places = some["keys"].to_pylist(), some["places"].to_pylist()
            found = model.levels(np.frombuffer(b"".join(places), np.uint8).astype(np.int64), np.frombuffer(b"".join(keys), np.uint32)).astype(np.uint8).tobytes()
            ends = np.cumsum([0, *map(len, places)]).tolist()
            levels += [found[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
        return pa.table({"piece": asked["piece"], "part": asked["part"], "levels": pa.array(levels, pa.binary())})

    asked = pieces.select("piece", "rows", "known").mapInArrow(ask, "part int, piece long, keys binary, places binary")
    held = segments.select("shard", "bits", F.floor(F.col("shard") / SEGMENTS_TOGETHER).cast("int").alias("part"))
    answers = asked.groupBy("part").cogroup(held.groupBy("part")).applyInArrow(answer, "piece long, part int, levels binary")
    levels = answers.groupBy("piece").agg(F.sort_array(F.collect_list(F.struct("part", "levels")))["levels"].alias("levels"))
    return pieces.join(levels, "piece", "left").select("rows", "known", "levels")


def token_scores(tokens: np.ndarray, model: LookedUp, total: int, distinct: int) -> np.ndarray:
    """log10 of each token's probability after the one before it."""
    own, place = np.unique(tokens, return_inverse=True)
    counts = model.counts(own)[place]
    pairs, pair_place = np.unique(pairs_of(tokens), return_inverse=True)
    ends = model.counts(np.array([_END]))
    before = np.concatenate([ends, counts[:-1]])
    both = np.minimum(model.counts(pairs)[pair_place], np.minimum(before, counts))
    alone = (counts + 1) / (total + distinct + 1)
    return np.log10((both + SMOOTHING * alone) / (before + SMOOTHING))


def score_texts(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_tokens``, ``n_known`` (tokens that occur in
    ``training``), ``train_tokens``, ``base_score`` (words alone, exact) and ``score`` (the model),
    both log10 probabilities of the whole text.

    A null text counts as empty, which is an end alone; without training texts every token is
    unknown.
    """
    texts = training.select(training[text_col].alias("text"))
    counts = stored(word_counts(texts), "words")
    total, distinct = (int(x or 0) for x in counts.agg(F.sum("count"), F.count("*")).first())
    spark = docs.sparkSession
    by_count = counts.groupBy("count").agg(F.count("*").alias("n"))
    least = by_count.orderBy(F.desc("count")).limit(COMMON_WORDS).select("count", "n").toArrow().to_pydict()
    fits = int(np.searchsorted(np.cumsum(least["n"]), COMMON_WORDS, "right")) if least["n"] else 0
    bound = least["count"][fits - 1] if fits else total + 1
    common = counts.where(F.col("count") >= bound).toArrow()
    order = np.argsort(common["word"].to_numpy().view(np.uint64), kind="stable")
    known_words, known_counts = common["word"].to_numpy().view(np.uint64)[order], common["count"].to_numpy()[order]
    segments, shards = count_filter(texts)
    common_grams = spark.sparkContext.broadcast(CountFilter({row["shard"]: bytes(row["common"]) for row in segments.select("shard", "common").collect()}, shards))
    common_words = spark.sparkContext.broadcast((known_words, np.log10(known_counts + 1.0)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, logs = common_words.value
        row = TaskContext.get().partitionId() << 33
        for whole, own, levels in (piece for batch in batches for piece in zip(*batch.columns, strict=True)):
            ids, column = _unpacked(whole).columns
            model = LookedUp(_grams_of(column), _unpacked(own).column(0).to_numpy(), np.frombuffer(b"".join(levels.as_py() or []), np.uint8))
            for start, end, tokens, first in tokens_of(column):
                scores = np.add.reduceat(token_scores(tokens, model, total, distinct), first)
                at = np.minimum(np.searchsorted(known, tokens), max(0, len(known) - 1))
                common = known[at] == tokens if len(known) else np.zeros(len(tokens), bool)
                found = np.add.reduceat(np.where(common, logs[at] if len(known) else 0.0, 0.0), first)
                rest = np.flatnonzero(~common)
                n = end - start
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(rest, np.append(first, len(tokens))), pa.int32()), pa.array(tokens[rest].view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(row, row + n)), ids.slice(start, n), pa.array(np.diff(np.append(first, len(tokens)))), pa.array(np.add.reduceat(common.astype(np.int64), first)), pa.array(found), pa.array(scores), lists],
                    ["row", "doc_id", "n_tokens", "n_common", "found", "score", "rest"],
                )
                row += n

    rows = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))
    pieces = _looked_up(_pieces(rows, common_grams, shards), segments, shards)
    scored = stored(pieces.mapInArrow(run, f"row long, doc_id {rows.dtypes[0][1]}, n_tokens long, n_common long, found double, score double, rest array<long>"), "scores")
    rest = scored.select("row", F.explode("rest").alias("word")).join(counts, "word").groupBy("row").agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("count") + 1)).alias("rare"))
    base = F.col("found") + F.coalesce("rare", F.lit(0.0)) - F.col("n_tokens") * float(np.log10(total + distinct + 1))
    return scored.drop("rest").join(rest, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"), "score"
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents under a model of those outside the held-out fold."""
    docs = read(spark, tables_dir, "documents")
    held_out = id_fold("doc_id", FOLDS) == HELD_OUT
    return score_texts(docs, docs.where(~held_out)).withColumn("held_out", held_out)
