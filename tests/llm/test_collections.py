"""Operations that compare rows with each other, compared with brute force."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from dockcast.llm import components, decontamination, near_duplicates, neighbours


def _edited(words: list[str], places: list[int]) -> str:
    return " ".join(f"new{k}" if k in places else w for k, w in enumerate(words))


def _linked(sets: list[frozenset], ids: list) -> dict:
    """The smallest id that links lead to, by comparing all pairs."""
    parent = {i: i for i in ids}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if x and y and 100 * len(x & y) >= 75 * len(x | y):
                low, high = sorted((root(ids[a]), root(ids[b])))
                parent[high] = low
    return {i: root(i) for i in ids}


@pytest.mark.parametrize("block", [1 << 20, 600])
def test_near_duplicate_groups_match_all_pairs(spark, words_of, texts, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)
    draw = random.Random(7)
    rows = [t for t in texts if t is None or len(t) < 1000]
    for group in range(6):
        words = [f"g{group}w{draw.randrange(10**6)}" for _ in range(120)]
        rows += [_edited(words, draw.sample(range(120), draw.choice((0, 0, 1, 2, 3, 4, 6)))) for _ in range(14)]
    draw.shuffle(rows)
    ids = [3 * k + 5 for k in range(len(rows))]
    sets = []
    for text in rows:
        w = words_of(text)
        sets.append(frozenset(tuple(w[k : k + 5]) for k in range(len(w) - 4)) if len(w) >= 5 else frozenset([tuple(w)] if w else []))
    want = _linked(sets, ids)
    docs = spark.createDataFrame(list(zip(ids, rows, rows, strict=True)), "doc_id long, text string, component string")
    got = near_duplicates.near_duplicates(docs).collect()
    assert sorted(map(tuple, got)) == sorted((i, len(s), want[i], want[i] == i) for i, s in zip(ids, sets, strict=True))


def test_near_duplicates_of_no_rows_and_of_rows_without_id(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (4, "a b c d e f"), (4, "a b c d e f")], "doc_id long, text string")
    assert sorted(map(tuple, near_duplicates.near_duplicates(docs).collect()), key=str) == [(4, 2, 4, True), (4, 2, 4, True), (None, 2, None, True)]
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_chain_a_star_and_a_ring(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(200 + k, 200 + (k + 1) % 9) for k in range(9)] + [(300, 300), (None, 1)]
    got = dict(map(tuple, components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 160)} | {k: 200 for k in range(200, 209)}


def test_benchmark_windows_match_a_search_of_every_document(spark):
    draw = random.Random(3)
    vocabulary = ["the", "of", "a", "É", "é", "x1", "Zwei", "drei", "vier", "fünf"]
    items = [" ".join(draw.choices(vocabulary, k=n)) for n in (25, 12, 10, 3, 1, 40)] + ["", None, "?!"]
    documents = [" ".join(draw.choices(vocabulary, k=60)) for _ in range(30)]
    documents += [f"start, {items[0]} - END", items[0].upper(), f"{items[1]} {items[2]} {items[5]}", " ".join(items[0].split()[5:16]), "", None, items[2], items[2]]
    documents += [f" {other} ".join(items[0].split()[3:15]) for other in ("new", "two new", "of the", "three new words")] + ["new " * 200 + items[5].replace(" ", " new ", 9) + " é" * 300]
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode())
    want = []
    for k, text in enumerate(documents):
        words, hit, names, near = split(text), set(), set(), set()
        for name, item in enumerate(items):
            term = split(item)
            size = min(10, len(term))
            windows = {tuple(term[i : i + size]) for i in range(len(term) - size + 1)} if size else set()
            for i in range(len(words) - size + 1 if windows else 0):
                if tuple(words[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    names.add(str(name))
            for window in windows:
                ends = {i for i, word in enumerate(words) if word == window[0]}
                for word in window[1:]:
                    ends = {i + k for i in ends for k in (1, 2, 3) if i + k < len(words) and words[i + k] == word}
                if ends:
                    near.add(name)
        want.append((k, len(words), len(hit), len(names), hashlib.sha256(",".join(sorted(names)).encode()).hexdigest(), bool(hit), len(near)))
    assert sum(row[-1] > row[3] for row in want) > 3
    docs = spark.createDataFrame([(k, text, "x") for k, text in enumerate(documents)], "doc_id long, text string, term string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert sorted(map(tuple, decontamination.contamination(docs, benchmark).collect())) == want
    assert decontamination.contamination(docs, benchmark.limit(0)).where("contaminated").count() == 0
    assert decontamination.contamination(docs.limit(0), benchmark).count() == 0
    odd = spark.createDataFrame([(None, items[0]), (None, None), (7, items[0]), (7, items[0]), (7, "other words")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_hit) for r in decontamination.contamination(odd, benchmark.where("item_id = 0")).collect()) == [(0, 0), (0, 25), (7, 0), (7, 25), (7, 25)]


def test_neighbours_are_found_and_scored_exactly(spark):
    x = np.random.default_rng(5).normal(size=(1500, 24)).astype(np.float32)
    x[700:1000] = x[3]  # one very common vector
    rows = [(k, v.tolist()) for k, v in enumerate(x)] + [(2000, None), (2001, [0.0] * 24), (2002, [float("nan")] * 24), (2003, [1.0, 2.0]), (None, x[0].tolist()), (5, x[5].tolist())]
    vectors = neighbours.usable(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    found = neighbours.nearest(vectors.where("id % 50 = 0"), vectors).collect()
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    hits = 0
    for query in range(0, 1500, 50):
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        near = unit @ unit[query]
        near[query] = -2
        best = np.lexsort((np.arange(1500), -np.round(near, 12)))[:5]
        assert [r.rank for r in own] == [1, 2, 3, 4, 5]
        assert all(r.score == pytest.approx(near[r.vec_id], abs=1e-12) for r in own)
        hits += len({r.vec_id for r in own} & set(best.tolist()))
    assert hits >= 0.9 * 150
    assert neighbours.nearest(vectors, vectors.limit(0)).count() == 0
    assert Counter(r.query_id for r in neighbours.nearest(vectors.where("id = 2003"), vectors).collect()) == {}


def test_a_query_far_from_all_others_still_gets_its_neighbours(spark):
    draw = np.random.default_rng(8)
    cluster = draw.normal(size=64)
    rows = [(k, (cluster + 1e-3 * draw.normal(size=64)).tolist()) for k in range(100, 160)]
    lone = [(k, draw.normal(size=64).tolist()) for k in range(12)]
    for others in (rows, rows[:3]):
        vectors = neighbours.usable(spark.createDataFrame(others, "vec_id long, embedding array<double>"))
        queries = neighbours.usable(spark.createDataFrame(lone, "vec_id long, embedding array<double>"))
        unit = np.array([v for _, v in others]) / np.linalg.norm([v for _, v in others], axis=1, keepdims=True)
        want = {(q, rank + 1, others[k][0]) for q, v in lone for rank, k in enumerate(np.argsort(-(unit @ v))[:5])}
        assert {(r.query_id, r["rank"], r.vec_id) for r in neighbours.nearest(queries, vectors).collect()} == want


def test_scaled_copies_tie_and_the_smallest_ids_win(spark):
    one = np.random.default_rng(9).normal(size=16)
    ids = random.Random(9).sample(range(1, 200), 60)
    rows = [(i, (one * 2.0**k).tolist()) for k, i in enumerate(ids)] + [(0, one.tolist())]
    vectors = neighbours.usable(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = neighbours.nearest(vectors.where("id = 0"), vectors).collect()
    assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"])] == sorted(ids)[:5]
