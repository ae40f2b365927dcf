"""Conversation repair against a plain search over all edits.  All chat turns here are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from ferry.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string"


def cheapest(turns):
    """The cheapest edits and what they leave, by shortest paths over (turns read, role written last)."""
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, i, last, out = heapq.heappop(queue)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(turns) and last in ("", "a"):
            return cost, audit, out
        follows = "a" if last == "u" else "u"
        heapq.heappush(queue, (cost + 5, audit + "I", i, follows, (*out, (repair.ROLES[follows], ""))))
        if i < len(turns):
            role, text, fault = turns[i]
            heapq.heappush(queue, (cost + 2, audit + "D", i + 1, last, out))
            if fault not in ("blank", "duplicate"):
                extra = 5 * (fault == "truncated")
                if role[:1] == follows or (role[:1] == "s" and not last):
                    heapq.heappush(queue, (cost + extra, audit + "K", i + 1, role[:1], (*out, (role, text))))
                heapq.heappush(queue, (cost + extra + 1, audit + "R", i + 1, follows, (*out, (repair.ROLES[follows], text))))


def slow_report(rows):
    """All turns of one conversation -> the columns of the report."""
    rows = sorted(((t is not None, t or 0, r or " ", " " if x is None else x) for t, r, x in rows))
    turns, seen = [], set()
    for _, _, role, text in rows:
        last = re.findall(r"[^\x20\x09-\x0D]", text)[-1:]
        turns.append((role, text, "blank" if not last else "duplicate" if (role, text) in seen else None if last[0] in ".!?" else "truncated"))
        seen.add((role, text))
    numbers = {t for known, t, *_ in rows if known}
    roles = [r[:1] for r, _, _ in turns]
    cost, audit, out = cheapest(turns)
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *[sum(t[2] == f for t in turns) for f in repair.COUNTED],
            sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])), cost, audit,
            hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()), out


def made_up(rng, n):
    """Chat turns that mostly alternate, with every kind of fault."""
    rows = []
    for i in range(n):
        role = rng.choice([("user", "assistant")[i % 2]] * 12 + ["user", "assistant", "system", None, "tool"])
        text = rng.choice([f"Answer {rng.random()}."] * 8 + ["", None, " \n", "Yes.", "Cut off", "Really?\r\n", "…", "𝄞!"])
        rows += [(rng.choice([i] * 9 + [None, i + 1]), role, text)] * rng.choice([1] * 15 + [2])
    return rows


@pytest.mark.parametrize("block", [1, 3, 64])
def test_repairs_match_a_plain_search(spark, block):
    rng = random.Random(block)
    chats = {c: made_up(rng, rng.choice([1, 2, 3, 5, 8, 13, 90])) for c in range(150)}
    rows = [(c, *r) for c, rs in chats.items() for r in rs]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' fault", "1 block", "2 what")
    got = {r.conv_id: tuple(r)[1:] for r in repair.repair_report(turns.repartition(5), block).collect()}
    left = {}
    for r in repair.repaired_turns(turns, block).orderBy("conv_id", "position").collect():
        left.setdefault(r.conv_id, []).append((r.role, r.text))
    assert set(got) == set(chats)
    for c, rs in chats.items():
        want, out = slow_report(rs)
        assert got[c] == want, rs
        assert left.get(c, []) == list(out)


def test_blocks_join_to_the_same_repair():
    """Without Spark: a conversation cut into blocks of any size costs what it costs in one."""
    rng = random.Random(2)
    for _ in range(300):
        turns = [(rng.choice(["user", "assistant", "system", "tool"]), str(i), rng.choice([None] * 4 + list(repair.COUNTED))) for i in range(rng.randrange(1, 25))]
        size = rng.choice([1, 2, 5, 30])
        paths = {repair.START: repair.Path(0, ())}
        for i in range(0, len(turns), size):
            part = turns[i:i + size]
            options = repair.block_repairs([repair.Turn(r[:1], f) for r, _, f in part])
            block = {"roles": [t[0] for t in part], "texts": [t[1] for t in part],
                     "repairs": [dict(zip(("before", "after", "cost", "audit"), o)) for o in options]}
            paths = repair.continued(paths, block)
        final = min((paths[p].cost, "".join(s[1] for s in paths[p].steps), list(repair.repaired(paths[p].steps)))
                    for p in (repair.START, repair.ASSISTANT) if p in paths)
        cost, audit, out = cheapest(turns)
        assert final == (cost, audit, list(out)), turns


def test_a_long_conversation_and_an_empty_table(spark):
    n = 20_000
    turns = spark.range(n).selectExpr("7L conv_id", "id turn", "IF(id % 2 = 0, 'user', 'assistant') role", "concat('Turn ', id, '.') text")
    (r,) = repair.repair_report(turns.where("turn != 11")).collect()
    assert (r.gaps, r.illegal, r.cost, len(r.audit)) == (1, 1, 2, n - 1) and r.audit.count("D") == 1
    assert repair.repair_report(turns.limit(0)).count() == 0
