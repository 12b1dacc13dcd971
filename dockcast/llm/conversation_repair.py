"""Repairing the turn structure of conversations at the least cost.

A well-formed conversation has an optional system row, then pairs of a user and an assistant row. Rows
are kept, given another role or deleted; blank and repeated ones have to go, and a truncated one
costs more if it stays. (Making up a missing row would cost more than deleting its partner, and the
system row if that leaves it alone, so the cheapest repair never does.) Of equally cheap
repairs the one whose edits, written K, R and D, come first in ASCII order is taken.

While a conversation is read, its repaired part is in one of four states: empty, or ending with a system,
user or assistant row. The edits are found by divide and conquer in linear space: the costs of reaching
each state from the front and of finishing from it meet in the middle, the best crossing is chosen, and
both halves are solved in the same way. Rows are sorted over all tasks and cut into blocks, for each of
which only the costs between its first and last states are kept; crossings are chosen between blocks
first and inside them afterwards, so no task needs a whole conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockcast.llm.common import join_by_share, stored

REROLE, DELETE, TRUNCATED = 1, 2, 5
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
#: The initials of the roles that may follow each state, and the states they lead to.
NEXT = {EMPTY: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
COMPLETE = (EMPTY, ASSISTANT)
NAMES = {USER: "user", ASSISTANT: "assistant"}
#: Rows of a block, and characters of text after which it ends.
BLOCK_ROWS, BLOCK_CHARS = 4096, 1 << 20
_SPACES = " \t\n\v\f\r"

#: What a row or a block allows: (state before, state after, cost, rank of its edits among those from the same state).
Step = list[tuple[int, int, int, int]]


def edit_of(role: str, before: int, after: int) -> str:
    """The edit that leads from one state to another by a row of this role."""
    return "D" if before == after else "K" if NEXT[before].get(role[:1]) == after else "R"


def row_step(role: str, fault: str) -> Step:
    step = [(state, state, DELETE, ord("D")) for state in NEXT]
    if fault not in ("blank", "duplicate"):
        for before, following in NEXT.items():
            for after in following.values():
                edit = edit_of(role, before, after)
                if edit == "K" or after != SYSTEM:
                    step.append((before, after, REROLE * (edit == "R") + TRUNCATED * (fault == "truncated"), ord(edit)))
    return step


def _forward(steps: list[Step], start: int) -> dict[int, tuple[int, int]]:
    """For each state that can be reached, the least cost and the rank of the first edits that give it."""
    reached = {start: (0, 0)}
    for step in steps:
        best: dict[int, tuple[int, int, int]] = {}
        for before, after, cost, rank in step:
            if before in reached:
                found = (reached[before][0] + cost, reached[before][1], rank)
                best[after] = min(best.get(after, found), found)
        order = sorted(best, key=lambda state: best[state][1:])
        reached = {state: (best[state][0], k) for k, state in enumerate(order)}
    return reached


def _backward(steps: list[Step], end: int) -> dict[int, int]:
    """The least cost from each state to ``end``."""
    left = {end: 0}
    for step in reversed(steps):
        costs: dict[int, int] = {}
        for before, after, cost, _ in step:
            if after in left:
                costs[before] = min(costs.get(before, left[after] + cost), left[after] + cost)
        left = costs
    return left


def crossings(steps: list[Step], start: int, end: int) -> list[int]:
    """The state after each step of the cheapest way from ``start`` to ``end``, of equals the one with the first edits."""
    if len(steps) == 1:
        return [end]
    middle = len(steps) // 2
    ahead, behind = _forward(steps[:middle], start), _backward(steps[middle:], end)
    state = min(ahead.keys() & behind.keys(), key=lambda s: (ahead[s][0] + behind[s], ahead[s][1]))
    return crossings(steps[:middle], start, state) + crossings(steps[middle:], state, end)


def _fault(text: str, repeated: bool) -> str:
    last = text.rstrip(_SPACES)[-1:]
    return "blank" if not last else "duplicate" if repeated else "" if last in ".!?" else "truncated"


def _blocks(turns: DataFrame) -> DataFrame:
    """Rows in order, some of one conversation at a time, with the costs between the states around them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        last, held, size = None, [], 0

        def block() -> dict:
            steps = [row_step(row["role"], row["fault"]) for row in held]
            between = [(start, state, *costs) for start in NEXT for state, costs in _forward(steps, start).items()]
            return {"conv_id": last[0], "block": number, "rows": held, "step": [x for way in between for x in way]}

        for batch in batches:
            done = []
            for conv_id, turn, role, text, later in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if held and (conv_id != last[0] or len(held) >= BLOCK_ROWS or size >= BLOCK_CHARS):
                    done.append(block())
                    number, held, size = number + 1, [], 0
                repeated = later or last == (conv_id, turn, role, text)
                last = (conv_id, turn, role, text)
                held.append({"turn": turn, "role": role, "text": text, "fault": _fault(text, repeated)})
                size += len(text)
            yield pa.RecordBatch.from_pylist(done, schema)
        if held:
            yield pa.RecordBatch.from_pylist([block()], schema)

    row = pa.struct([("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("fault", pa.string())])
    schema = pa.schema([("conv_id", pa.int64()), ("block", pa.int64()), ("rows", pa.list_(row)), ("step", pa.list_(pa.int32()))])
    return turns.mapInArrow(run, "conv_id long, block long, rows array<struct<turn: long, role: string, text: string, fault: string>>, step array<int>")


def _between_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(block, start, end): the states around each block of every conversation."""
    for batch in batches:
        found = {"block": [], "start": [], "end": []}
        for own in batch.column(0).to_pylist():
            steps = [list(zip(*[iter(one["step"])] * 4, strict=True)) for one in own]
            reached = _forward(steps, EMPTY)
            ends = crossings(steps, EMPTY, min((s for s in COMPLETE if s in reached), key=reached.get))
            found["block"] += [one["block"] for one in own]
            found["start"] += [EMPTY, *ends[:-1]]
            found["end"] += ends
        yield pa.RecordBatch.from_pydict(found, pa.schema([("block", pa.int64()), ("start", pa.int32()), ("end", pa.int32())]))


def _inside_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(block, edits, roles): the edit of each row, and its role afterwards."""
    for batch in batches:
        found = {"conv_id": batch.column(0), "block": batch.column(1), "rows": batch.column(2), "edits": [], "roles": []}
        for rows, start, end in zip(*(column.to_pylist() for column in batch.columns[2:]), strict=True):
            states = [start, *crossings([row_step(row["role"], row["fault"]) for row in rows], start, end)]
            edits = [edit_of(row["role"], a, b) for row, a, b in zip(rows, states, states[1:])]
            found["edits"].append(edits)
            found["roles"].append([NAMES[b] if edit == "R" else row["role"] for row, edit, b in zip(rows, edits, states[1:])])
        yield pa.RecordBatch.from_pydict(found)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per row of ``turns`` (conv_id, turn, role, text): ``conv_id``, ``block`` and ``place``, by
    which a conversation's rows are in order, ``turn``, ``role``, ``text``, ``fault`` (blank, duplicate,
    truncated or none), ``edit`` (K, R or D) and ``new_role``.

    Rows are taken by turn, null turns first, then by role and text. A null role or text counts as
    one space. Rows without a conversation's id are a conversation of their own.
    """
    texts = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), *[F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")])
    keyed = texts.withColumns({"a": F.xxhash64("conv_id", "role", "text"), "b": F.xxhash64("text", "role", F.lit(1), "conv_id")})
    first = F.when(F.count("turn") == F.count("*"), F.min("turn")).alias("first")
    repeated = stored(keyed.groupBy("a", "b").agg(F.count("*").alias("n"), first).where("n > 1"), "repeated")
    later = F.col("n").isNotNull() & ~F.col("turn").eqNullSafe(F.col("first"))
    marked = stored(join_by_share(keyed, repeated, ["a", "b"], "left").select("conv_id", "turn", "role", "text", later.alias("later")), "turns")
    order = ["conv_id", "turn", "role", "text"]
    blocks = stored(_blocks(marked.repartitionByRange(*order).sortWithinPartitions(*order)), "blocks")
    by_conversation = blocks.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("block", "step"))).alias("steps"))
    around = by_conversation.select("steps").mapInArrow(_between_blocks, "block long, start int, end int")
    solved = blocks.join(around, "block").select("conv_id", "block", "rows", "start", "end").mapInArrow(_inside_blocks, f"conv_id long, block long, rows {blocks.schema['rows'].dataType.simpleString()}, edits array<string>, roles array<string>")
    row = F.posexplode(F.arrays_zip("rows", "edits", "roles")).alias("place", "row")
    return solved.select("conv_id", "block", row).select("conv_id", "block", "place", "row.rows.*", F.col("row.edits").alias("edit"), F.col("row.roles").alias("new_role"))


class _Report:
    """What is said about one conversation; its rows come in order and aren't kept."""

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id, self.before, self.turn, self.lowest, self.turns = conv_id, None, None, None, 0
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), 0)
        self.edits: list[str] = []
        self.digest, self.begun = hashlib.sha256(), False

    def add(self, turn: int | None, role: str, text: str, fault: str, edit: str, new_role: str) -> None:
        if turn is not None and turn != self.turn:
            self.lowest, self.turn, self.turns = turn if self.turns == 0 else self.lowest, turn, self.turns + 1
        if fault:
            self.counts[fault] += 1
        self.counts["illegal"] += self.before is not None and self.before + role[:1] not in ("su", "ua", "au")
        self.before = role[:1]
        self.counts["cost"] += DELETE if edit == "D" else REROLE * (edit == "R") + TRUNCATED * (fault == "truncated")
        self.edits.append(edit)
        if edit != "D":
            self.digest.update(f"{chr(10) * self.begun}{new_role}:{text}".encode())
            self.begun = True

    def row(self) -> dict:
        gaps = self.turn - self.lowest + 1 - self.turns if self.turns else 0
        return {"conv_id": self.conv_id, "gaps": gaps, **self.counts, "audit": "".join(self.edits), "repaired_sha256": self.digest.hexdigest()}


def repair_report(repaired: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``: ``gaps`` in its turns, its ``blank``,
    ``duplicate`` and ``truncated`` rows, ``illegal`` pairs of roles, the ``cost`` of the repair, its
    ``audit`` (the edits) and ``repaired_sha256``, a digest of the repaired ``role:text`` lines.

    A digest needs a conversation's rows in order, so they stream through one task, which keeps nothing
    but the edits.
    """
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    schema = pa.schema([("conv_id", pa.int64()), *((name, pa.int64()) for name in counts), ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        report = None
        for batch in batches:
            done = []
            for conv_id, *row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if report is None or report.conv_id != conv_id:
                    done += [report.row()] if report else []
                    report = _Report(conv_id)
                report.add(*row)
            yield pa.RecordBatch.from_pylist(done, schema)
        if report:
            yield pa.RecordBatch.from_pylist([report.row()], schema)

    ordered = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "block", "place")
    return ordered.select("conv_id", "turn", "role", "text", "fault", "edit", "new_role").mapInArrow(run, f"conv_id long, {', '.join(f'{name} long' for name in counts)}, audit string, repaired_sha256 string")
