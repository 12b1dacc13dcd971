"""Repairs of conversations, compared with a search over all edits, insertions included."""

import hashlib
import random
from itertools import groupby

import pytest

from dockcast.llm import conversation_repair

SCHEMA = "note string, text string, role string, turn long, conv_id long"
INITIALS = {"": "su", "s": "u", "u": "a", "a": "u"}


def _cheapest(rows: list[tuple]) -> tuple[int, str, tuple]:
    """Cost, edits and repaired rows of the cheapest repair with the first edits; ``rows`` hold role, text and fault."""
    best = {"": (0, "", ())}

    def inserted(best: dict) -> dict:
        best = dict(best)
        for _ in range(4):
            for last, (cost, edits, out) in list(best.items()):
                for role in ("user", "assistant"):
                    if role[0] in INITIALS[last]:
                        found = (cost + 5, edits + "I", (*out, (role, "")))
                        best[role[0]] = min(best.get(role[0], found), found)
        return best

    for role, text, fault in rows:
        following: dict = {}
        for last, (cost, edits, out) in inserted(best).items():
            options = [(last, (cost + 2, edits + "D", out))]
            if fault not in ("blank", "duplicate"):
                kept = cost + 5 * (fault == "truncated")
                options += [(new[:1], (kept, edits + "K", (*out, (new, text)))) for new in [role] if new[:1] and new[:1] in INITIALS[last]]
                options += [(new[0], (kept + 1, edits + "R", (*out, (new, text)))) for new in ("user", "assistant") if new[0] in INITIALS[last]]
            for state, found in options:
                following[state] = min(following.get(state, found), found)
        best = following
    return min(found for last, found in inserted(best).items() if last in ("", "a"))


def _expected(rows: list[tuple]) -> set[tuple]:
    out = set()
    order = sorted(((c, t, " " if r is None else r, " " if x is None else x) for c, t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or 0, r[2], r[3]))
    for conv_id, own in groupby(order, key=lambda r: r[0]):
        own, seen, faults = list(own), set(), []
        for _, _, role, text in own:
            last = text.strip(" \t\n\v\f\r")[-1:]
            faults.append("blank" if not last else "duplicate" if (role, text) in seen else "" if last in ".!?" else "truncated")
            seen.add((role, text))
        turns = [t for _, t, _, _ in own if t is not None]
        pairs = [a[2][:1] + b[2][:1] for a, b in zip(own, own[1:])]
        cost, edits, repaired = _cheapest([(r[2], r[3], fault) for r, fault in zip(own, faults, strict=True)])
        digest = hashlib.sha256("\n".join(f"{role}:{text}" for role, text in repaired).encode()).hexdigest()
        gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
        out.add((conv_id, gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), sum(p not in ("su", "ua", "au") for p in pairs), cost, edits, digest))
    return out


@pytest.mark.parametrize("block_rows", [4096, 3])
def test_repairs_match_a_search_over_all_edits(spark, monkeypatch, block_rows):
    monkeypatch.setattr(conversation_repair, "BLOCK_ROWS", block_rows)
    draw = random.Random(11)
    # Made-up turns for the test: few texts, so that many repeat, are blank or lack an end.
    texts = ["Yes.", "No!", "Why? ", "and then", "", " \n", None, "Fine.\n", "a", "Once more."]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    rows = []
    for conv_id in range(150):
        for turn in range(draw.randrange(1, 12)):
            usual = roles[turn % 2] if draw.random() < 0.6 else draw.choice(roles)
            text = f"Turn {turn}." if draw.random() < 0.6 else draw.choice(texts)
            rows += [(conv_id, None if draw.random() < 0.05 else 2 * turn, usual, text)] * (1 + (draw.random() < 0.1))
    rows += [(None, 0, "user", "Hello."), (None, 1, "assistant", "Hello."), (999, None, "user", "x" * 2_000_000)]
    turns = spark.createDataFrame([("x", x, r, t, c) for c, t, r, x in rows], SCHEMA).repartition(5)
    repaired = conversation_repair.repair_conversations(turns)
    assert repaired.count() == len(rows)
    found = [tuple(row) for row in conversation_repair.repair_report(repaired).collect()]
    assert len(found) == 152 and set(found) == _expected(rows)


def test_no_turns_give_no_report(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert conversation_repair.repair_report(conversation_repair.repair_conversations(turns)).count() == 0
