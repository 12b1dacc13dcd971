"""SimHash groups, compared with all pairs of fingerprints."""

import random

import pytest
import xxhash

from dockcast.llm import fingerprints


def _fingerprint(words: list[str]) -> int:
    runs = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _components(prints: list[int], ids: list[int]) -> list[int]:
    root = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 3 and root[i] != root[j]:
                root = [root[j] if r == root[i] else r for r in root]
    return [min(ids[k] for k in range(len(ids)) if root[k] == root[i]) for i in range(len(ids))]


def test_groups_match_all_pairs(spark, words_of, texts, monkeypatch):
    monkeypatch.setattr(fingerprints, "SLICE", 1000)
    draw = random.Random(3)
    base = [f"w{draw.randrange(500)}" for _ in range(2000)]
    near = [" ".join(w if draw.random() > 0.002 else "other" for w in base) for _ in range(40)]
    rows = [(100 - k, text) for k, text in enumerate([*texts, "One two", "one  TWO\n", *near])]
    found = fingerprints.fingerprint_groups(spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, print string").repartition(4))
    prints = [_fingerprint(words_of(text)) for _, text in rows]
    components = _components(prints, [i for i, _ in rows])
    assert len(set(components)) > 5 and max(map(components.count, components)) > 20
    assert sorted(map(tuple, found.collect())) == sorted((i, f"{p:016x}", c) for (i, _), p, c in zip(rows, prints, components, strict=True))
    assert fingerprints.fingerprint_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("cut", [1 << 15, 40])
def test_links_reach_all_near_fingerprints(spark, monkeypatch, cut):
    """Chains of few differing bits beside fingerprints that only come close, in whole and in cut groups."""
    monkeypatch.setattr(fingerprints, "CUT", cut)
    draw = random.Random(5)
    prints = {draw.getrandbits(64) for _ in range(100)}
    for bits in (1, 3, 4, 4, 3):
        for one in draw.sample(sorted(prints), 60):
            for bit in draw.sample(range(64), bits):
                one ^= 1 << bit
            prints.add(one)
    prints = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    links = fingerprints.near_prints(spark.createDataFrame([(p,) for p in prints], "print long")).collect()
    root = {p: p for p in prints}

    def top(p: int) -> int:
        return p if root[p] == p else top(root[p])

    for a, b in links:
        assert top(a) == top(b) or not root.update({max(top(a), top(b)): min(top(a), top(b))})
    assert [top(p) for p in prints] == _components([p % (1 << 64) for p in prints], prints)
