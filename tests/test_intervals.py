"""Joins over time bins against a comparison of all rows, and their plans."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from ferry.operators import extract, retention
from ferry.operators.intervals import join_within


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    points = [(i, rng.choice("ab"), rng.choice([None, rng.randrange(5_000), 100, 0])) for i in range(200)]
    periods = [(i, rng.choice("ab"), s, rng.choice([None, s, s + rng.randrange(40), s - 1, s + 4_000])) for i in range(60) for s in [rng.randrange(5_000)]]
    return points, [*periods, (60, "a", None, 7)]


def test_points_meet_the_periods_they_lie_in(spark, rows):
    points, periods = rows
    p = spark.createDataFrame(points, "id int, k string, at long").withColumn("at", F.timestamp_seconds("at"))
    q = spark.createDataFrame(periods, "run int, k string, s long, e long").withColumns({c: F.timestamp_seconds(c) for c in "se"})
    inside = {(i, r) for i, k, at in points for r, of, s, e in periods if k == of and None not in (at, s, e) and s <= at <= e}
    joined = join_within(p, q, "at", "s", "e", on=["k"])
    assert sorted((r.id, r.run) for r in joined.collect()) == sorted(inside)
    child, parent = p.withColumnRenamed("k", "ck"), q
    kept = extract.extract_by_parent(child, parent, "c.ck = p.k", within=("at", "s", "e"))
    left = retention.purge_by_parent(child, parent, F.expr("c.ck = p.k"), None, within=("at", "s", "e"))
    assert kept.columns == left.columns == child.columns
    assert {r.id for r in kept.collect()} == {i for i, _ in inside}
    assert {r.id for r in left.collect()} == {i for i, *_ in points} - {i for i, _ in inside}
    for df in (joined, kept, left):
        assert "NestedLoop" not in df._jdf.queryExecution().executedPlan().toString()


def test_no_periods(spark):
    p = spark.range(3).selectExpr("id", "timestamp_seconds(id) at")
    none = spark.createDataFrame([], "s timestamp, e timestamp")
    assert join_within(p, none, "at", "s", "e").count() == 0 and join_within(p, none, "at", "s", "e", how="left_anti").count() == 3
