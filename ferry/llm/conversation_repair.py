"""Repair of chat conversations: the cheapest edits that give user and assistant alternate turns.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an assistant turn.
Its turns are aligned with each feasible length of that pattern, as Wagner and Fischer align two strings.
Patterns that end alike share their last part, so one table serves all lengths; it is only filled within the band
that the cost of a simple repair allows (Ukkonen).  Backtracing gives the edits of each cheapest length, and the
smallest string of edit initials wins.

Edits and costs: Keep 0; Rerole, to user or assistant, 1; Delete 2; Insert an empty turn 5.  Blank turns and turns that repeat an
earlier one must be deleted.  A truncated turn that stays costs 5 more.

A conversation may hold a large share of all turns.  Turns are dealt by conversation and turn number, and each task aligns
blocks of them for every role that may stand before and after the block.  The blocks of a conversation are then read in order, keeping
one repair for each last role and handing on turns as soon as those repairs agree, so memory stays small however
long the conversation is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.llm.storage import stored

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
BLOCK_TURNS = 64

# The role written last: nothing yet, the system turn, a user turn, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {"u": "user", "a": "assistant"}
STATE = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
NEXT = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
OTHER = {"u": "a", "a": "u"}
LEGAL = ("su", "ua", "au")
INFINITE = float("inf")
ROWS_AT_ONCE = 1000

COUNTED = ("blank", "duplicate", "truncated")
BLOCKS = ("conv_id long, block long, roles array<string>, texts array<string>, repairs array<struct<before:int,after:int,cost:long,audit:string>>, "
          "blank long, duplicate long, truncated long, illegal long, turns long, first_turn long, last_turn long")
REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
REPAIRED = "conv_id long, position long, role string, text string"


class Turn(NamedTuple):
    """What the alignment needs of a turn: its role's initial and its fault, if any."""

    initial: str
    fault: str | None = None

    @property
    def must_go(self) -> bool:
        return self.fault in ("blank", "duplicate")

    def stays_as(self, initial: str) -> float:
        if self.must_go:
            return INFINITE
        return (self.initial != initial) * REROLE + (self.fault == "truncated") * TRUNCATED


def incumbent(turns: list[Turn]) -> int:
    """Cost of a simple repair between any two roles: delete what has a fault, change roles of the rest, and insert at either end."""
    rest = [t.initial for t in turns if not t.fault]
    wrong = sum(initial != "ua"[i % 2] for i, initial in enumerate(rest))
    other = sum(initial != "au"[i % 2] for i, initial in enumerate(rest))
    return DELETE * (len(turns) - len(rest)) + REROLE * min(wrong, other) + 2 * INSERT


class Alignment:
    """Costs of aligning the last turns of a block with the last part of a pattern that ends with ``last``."""

    def __init__(self, turns: list[Turn], last: str, budget: int):
        self.turns, self.last = turns, last
        self.rows: list[dict[int, float]] = [{}] * len(turns) + [{}]
        below: dict[int, float] = {}
        for i in range(len(turns), -1, -1):
            left, row = len(turns) - i, {}
            for j in range(max(0, left - budget // DELETE), left + budget // INSERT + 1):
                cost = INFINITE if i < len(turns) or j else 0
                if i < len(turns):
                    cost = below.get(j, INFINITE) + DELETE
                    if j:
                        cost = min(cost, below.get(j - 1, INFINITE) + turns[i].stays_as(self.role(j)))
                if j:
                    cost = min(cost, row.get(j - 1, INFINITE) + INSERT)
                row[j] = cost
            self.rows[i] = below = row

    def role(self, to_end: int) -> str:
        return self.last if to_end % 2 else OTHER[self.last]

    def audit(self, i: int, j: int) -> str:
        """The smallest string of initials among the cheapest edits of the turns from ``i`` on to ``j`` roles."""
        edits = []
        while i < len(self.turns) or j:
            cost, below = self.rows[i][j], self.rows[i + 1] if i < len(self.turns) else {}
            if below.get(j, INFINITE) + DELETE == cost:
                edits.append("D")
                i += 1
            elif j and self.rows[i].get(j - 1, INFINITE) + INSERT == cost:
                edits.append("I")
                j -= 1
            else:
                edits.append("K" if self.turns[i].initial == self.role(j) else "R")
                i, j = i + 1, j - 1
        return "".join(edits)

    def best(self, i: int, first: str, may_be_empty: bool) -> tuple[float, str]:
        """The cheapest repair of the turns from ``i`` on over all lengths of the pattern that begins with ``first``."""
        lengths = {j: c for j, c in self.rows[i].items() if (self.role(j) == first if j else may_be_empty)}
        least = min(lengths.values(), default=INFINITE)
        if least == INFINITE:
            return INFINITE, ""
        return least, min(self.audit(i, j) for j, c in lengths.items() if c == least)


def block_repairs(turns: list[Turn], before: tuple[int, ...] = (START, SYSTEM, USER, ASSISTANT),
                  after: tuple[int, ...] = (START, SYSTEM, USER, ASSISTANT)) -> list[tuple[int, int, int, str]]:
    """The best repair of a block for each role that stands before it and each that may be last after it."""
    n, found, budget = len(turns), [], incumbent(turns)
    # A system turn can only stay where nothing was written before it.
    systems = [i for i, t in enumerate(turns) if t.initial == "s" and not t.must_go] if START in before else []
    for end in after:
        if end in (START, SYSTEM):
            found += [(p, end, DELETE * n, "D" * n) for p in before if p == end]
            if end == SYSTEM and systems:
                kept = [(DELETE * (n - 1) + int(turns[i].stays_as("s")), "D" * i + "K" + "D" * (n - 1 - i)) for i in systems]
                found.append((START, end, *min(kept)))
            continue
        table = Alignment(turns, "u" if end == USER else "a", budget)
        for start in before:
            options = [table.best(0, NEXT[start], start == end)]
            if start == START:
                for i in systems:
                    if DELETE * i <= budget:
                        cost, audit = table.best(i + 1, "u", False)
                        options.append((cost + DELETE * i + turns[i].stays_as("s"), "D" * i + "K" + audit))
            cost, audit = min(options)
            if cost < INFINITE:
                found.append((start, end, int(cost), audit))
    return found


def repaired(steps) -> Iterator[tuple[str, str]]:
    """Role and text of every turn that the edits of some blocks leave or insert."""
    for state, audit, block in steps:
        turns = zip(block["roles"], block["texts"])
        for edit in audit:
            role, text = ("", "") if edit == "I" else next(turns)
            if edit == "D":
                continue
            initial = role[0] if edit == "K" else NEXT[state]
            state = STATE[initial]
            yield role if edit == "K" else ROLES[initial], text


def aligned_blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Turns in order in, blocks of one conversation with their repairs out."""
    schema = pa.schema([("conv_id", pa.int64()), ("block", pa.int64()), ("roles", pa.list_(pa.string())), ("texts", pa.list_(pa.string())),
                        ("repairs", pa.list_(pa.struct([("before", pa.int32()), ("after", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())]))),
                        *[(c, pa.int64()) for c in (*COUNTED, "illegal", "turns", "first_turn", "last_turn")]])
    block, begins, previous = TaskContext.get().partitionId() << 32, False, None
    out, rows = [], []

    def close(ends: bool) -> None:
        nonlocal block, rows
        # Where a conversation begins or ends within the partition, fewer roles can stand before or after the block.
        turns = [Turn(r[2][:1], r[4]) for r in rows]
        repairs = block_repairs(turns, (START,) if begins else (START, SYSTEM, USER, ASSISTANT),
                                (START, ASSISTANT) if ends else (START, SYSTEM, USER, ASSISTANT))
        numbers = [r[1] for r in rows if r[1] is not None]
        out.append(dict(
            conv_id=rows[0][0], block=block, roles=[r[2] for r in rows], texts=[r[3] for r in rows],
            repairs=[dict(zip(("before", "after", "cost", "audit"), r)) for r in repairs],
            illegal=sum(a.initial + b.initial not in LEGAL for a, b in zip(turns, turns[1:])),
            turns=len(set(numbers)), first_turn=numbers[0] if numbers else None, last_turn=numbers[-1] if numbers else None,
            **{c: sum(t.fault == c for t in turns) for c in COUNTED}))
        block, rows = block + 1, []

    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "fault"))):
            if previous and row[0] != previous[0]:
                close(ends=True)
                begins = True
            elif len(rows) == size:
                close(ends=False)
                begins = False
            if row[4] != "blank" and previous and row[:4] == previous[:4]:
                row = (*row[:4], "duplicate")
            rows.append(row)
            previous = row
        if out:
            yield pa.RecordBatch.from_pylist(out, schema)
            out = []
    if rows:
        close(ends=False)
        yield pa.RecordBatch.from_pylist(out, schema)


class Path(NamedTuple):
    """A repair up to the current block: its cost, and the (role before, edits, block) not yet handed on."""

    cost: int
    steps: tuple


def agreed(paths: dict[int, Path]) -> int:
    """How many of the first waiting steps all paths share."""
    shortest = min(len(p.steps) for p in paths.values())
    one, *others = (p.steps for p in paths.values())
    return next((i for i in range(shortest) if any(o[i][:2] != one[i][:2] for o in others)), shortest)


def continued(paths: dict[int, Path], block: dict) -> dict[int, Path]:
    """The best path to each last role after one more block."""
    best: dict[int, tuple] = {}
    for r in block["repairs"]:
        if r["before"] in paths:
            path = paths[r["before"]]
            steps = (*path.steps, (r["before"], r["audit"], block))
            option = (path.cost + r["cost"], "".join(s[1] for s in steps), steps)
            if r["after"] not in best or option[:2] < best[r["after"]][:2]:
                best[r["after"]] = option
    # Two insertions and a deletion lead from any last role to any other, so a path that costs more can't win.
    limit = min(b[0] for b in best.values()) + 2 * INSERT + DELETE
    return {after: Path(cost, steps) for after, (cost, _, steps) in best.items() if cost <= limit}


def repaired_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[tuple[str, str]], tuple | None]]:
    """Reads the blocks of each conversation in order; gives its repaired turns piece by piece, the last piece with the totals."""
    blocks = (row for batch in batches for row in batch.to_pylist())
    for conv_id, own in groupby(blocks, key=lambda b: b["conv_id"]):
        paths, audit, count = {START: Path(0, ())}, [], dict.fromkeys((*COUNTED, "illegal", "turns"), 0)
        lowest = highest = last_role = None
        for block in own:
            for c in count:
                count[c] += block[c]
            count["illegal"] += last_role is not None and last_role + block["roles"][0][:1] not in LEGAL
            last_role = block["roles"][-1][:1]
            if block["turns"]:
                count["turns"] -= block["first_turn"] == highest
                lowest, highest = block["first_turn"] if lowest is None else lowest, block["last_turn"]
            paths = continued(paths, block)
            done = agreed(paths)
            steps = next(iter(paths.values())).steps[:done]
            audit += [edits for _, edits, _ in steps]
            yield conv_id, repaired(steps), None
            paths = {after: Path(p.cost, p.steps[done:]) for after, p in paths.items()}
        final = min((paths[p] for p in (START, ASSISTANT) if p in paths), key=lambda p: (p.cost, "".join(s[1] for s in p.steps)))
        audit += [edits for _, edits, _ in final.steps]
        gaps = 0 if lowest is None else highest - lowest + 1 - count["turns"]
        yield conv_id, repaired(final.steps), (gaps, *[count[c] for c in (*COUNTED, "illegal")], final.cost, "".join(audit))


def aligned(turns: DataFrame, block_turns: int) -> DataFrame:
    """The aligned blocks of all conversations, each conversation in one partition and in order."""
    has_text, stops = F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit(" ")).alias("role"),
                        F.coalesce("text", F.lit(" ")).alias("text"))
    rows = rows.withColumn("said", F.md5(F.concat_ws("\n", "role", "text").cast("binary")))
    # Turns that are said again later in the conversation; most are said once.
    again = stored(rows.groupBy("conv_id", "said")
                   .agg(F.min("turn").alias("first_turn"), F.count_if(F.col("turn").isNull()).alias("without_turn"), F.count("*").alias("times"))
                   .where("times > 1").select(F.col("conv_id").alias("of"), F.col("said").alias("what"), "first_turn", "without_turn"))
    earlier = F.col("turn").isNotNull() & ((F.col("without_turn") > 0) | (F.col("turn") > F.col("first_turn")))
    fault = F.when(~has_text, "blank").when(F.coalesce(earlier, F.lit(False)), "duplicate").when(~stops, "truncated")
    judged = (rows.join(again, rows["conv_id"].eqNullSafe(again["of"]) & (rows["said"] == again["what"]), "left")
              .select("conv_id", "turn", "role", "text", fault.alias("fault")))
    ordered = judged.repartitionByRange("conv_id", "turn").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(partial(aligned_blocks, size=block_turns), BLOCKS).repartition("conv_id").sortWithinPartitions("conv_id", "block")


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [f.split() for f in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.string() if kind == "string" else pa.int64())
                                       for c, (_, kind) in zip(zip(*rows), fields)], [name for name, _ in fields])


def repair_report(turns: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row per conversation: faults found, cost and initials of the edits, and a SHA-256 of the repaired turns.

    ``turns`` has the columns conv_id, turn, role and text; others are ignored.  Turns are taken by number, those without one
    first, then by role and text; a null role or text reads as one space.  A repeated row is a duplicate turn.  ``gaps`` counts
    turn numbers missing between the smallest and the largest, ``illegal`` neighbours whose roles can't follow each other.  The digest is
    of ``role:text`` lines.  Turns without a conversation form one of their own.  An empty table gives an empty result.
    """
    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, digest, lines = [], hashlib.sha256(), 0
        for conv_id, said, totals in repaired_conversations(batches):
            for role, text in said:
                digest.update(f"{chr(10) if lines else ''}{role}:{text}".encode())
                lines += 1
            if totals:
                out.append((conv_id, *totals, digest.hexdigest()))
                digest, lines = hashlib.sha256(), 0
            if len(out) == ROWS_AT_ONCE:
                yield _batch(out, REPORT)
                out = []
        if out:
            yield _batch(out, REPORT)

    return aligned(turns, block_turns).mapInArrow(report, REPORT)


def repaired_turns(turns: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """The turns of all conversations after repair: conv_id, position (from 0), role and text.  Takes what ``repair_report`` takes."""
    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, position = [], 0
        for conv_id, said, totals in repaired_conversations(batches):
            for role, text in said:
                out.append((conv_id, position, role, text))
                position += 1
            if totals:
                position = 0
            if len(out) >= ROWS_AT_ONCE:
                yield _batch(out, REPAIRED)
                out = []
        if out:
            yield _batch(out, REPAIRED)

    return aligned(turns, block_turns).mapInArrow(repair, REPAIRED)
