"""Spelling variants, compared with trying every edit of every word."""

import re
from collections import Counter

from dockcast.llm import spelling_variants


def _expected(texts: list[str | None]) -> set[tuple]:
    runs = Counter(run for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", (text or "").encode().lower().decode()))
    words = {w: n for w, n in runs.items() if len(w) >= 5 and n >= 3}
    letters = sorted({c for w in words for c in w})

    def near(w: str) -> list[str]:
        edits = {w[:k] + w[k + 1 :] for k in range(len(w))} | {w[:k] + c + w[k + cut :] for k in range(len(w) + 1) for c in letters for cut in (0, 1)}
        return sorted((v for v in edits - {w} if v in words), key=lambda v: (-words[v], v))

    forms = {w: next((v for v in near(w)[:1] if words[v] >= 2 * words[w]), None) for w in words}

    def root(w: str) -> str:
        return root(forms[w]) if forms[w] else w

    return {(w, forms[w], root(w), n, len(near(w)), words.get(forms[w])) for w, n in words.items()}


def test_variants_match_trying_every_edit(spark, monkeypatch):
    monkeypatch.setattr(spelling_variants, "SLICE", 50)
    # Made-up misspellings: chains of forms, ties, anagrams, repeated letters, edits at both ends.
    counts = {
        "station": 50, "statoin": 9, "sttion": 20, "stattion": 20, "statiom": 5, "xstatiom": 3, "tation": 8, "stations": 25, "nstatio": 4,
        "aaaaa": 6, "aaaaaa": 12, "aaaaaaa": 24, "été dété": 3, "étété": 7, "Étété": 3, "etété": 3, "bikes": 3, "bakes": 3, "takes": 3, "rare": 9, "twice": 2,
    }
    texts = [None, "", "12 34 ×!", *(f" {word}, " * n for word, n in counts.items()), "Station STATION's stati0n " * 4]
    docs = spark.createDataFrame([(text, k) for k, text in enumerate(texts)], "text string, word long").repartition(3)
    found = spelling_variants.spelling_variants(docs)
    rows = [tuple(r) for r in found.collect()]
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert len(rows) == len(set(rows)) and set(rows) == _expected(texts)
    assert spelling_variants.spelling_variants(docs.limit(0)).count() == 0
