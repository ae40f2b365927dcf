"""Change capture: read window bounds, newest version, upsert laws."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ferry.operators import cdc

SCHEMA = "k string, v string, change_ts timestamp, change_seq bigint, dml_flag string"
T = dt.datetime(2026, 1, 1, 12, 0, 0)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_window_is_inclusive_to_the_microsecond(spark):
    target = spark.createDataFrame([("a", "x", T, None, None)], SCHEMA)
    changes = spark.createDataFrame([
        ("a", "on", T - dt.timedelta(minutes=10), 1, "U"),
        ("a", "off", T - dt.timedelta(minutes=10, microseconds=1), 2, "U")], SCHEMA)
    assert [r["v"] for r in cdc.delta_window(changes, target).collect()] == ["on"]


def test_empty_target_takes_every_change(spark):
    target = spark.createDataFrame([], SCHEMA)
    changes = spark.createDataFrame([("a", "x", T, 1, "U"), ("b", "y", T, 2, None)], SCHEMA)
    assert cdc.delta_window(changes, target).count() == 2


STRATEGIES = pytest.mark.parametrize("bound", [0, 1_000], ids=["shuffled", "broadcast"])


@STRATEGIES
def test_upsert_rules(spark, bound):
    target = spark.createDataFrame([("a", "stored", T, None, None), ("b", "stored", T, None, None),
                                    ("c", "stored", T, None, None)], SCHEMA)
    changes = spark.createDataFrame([
        ("a", "old", T - dt.timedelta(hours=1), 1, "U"),      # older than stored: ignored
        ("b", "v1", T + dt.timedelta(hours=1), 2, "U"),
        ("b", "v2", T + dt.timedelta(hours=1), 3, "U"),       # same time, higher sequence wins
        ("c", "gone", T, 4, "D"),                             # as new as stored: applies, flag kept
        ("d", "new", T, 5, "I"),
        ("d", "new", T, 5, "I"),                              # replayed copy
    ], SCHEMA)
    out = {r["k"]: (r["v"], r["dml_flag"])
           for r in cdc.delta_upsert(target, changes, ["k"], max_broadcast_rows=bound).collect()}
    assert out == {"a": ("stored", None), "b": ("v2", "U"), "c": ("gone", "D"), "d": ("new", "I")}
    hard = {r["k"] for r in cdc.delta_upsert(target, changes, ["k"], delete_flags=("D",),
                                              max_broadcast_rows=bound).collect()}
    assert hard == {"a", "b", "d"}


@STRATEGIES
def test_replaying_a_batch_changes_nothing(spark, bound):
    target = spark.createDataFrame([("a", "stored", T, None, None)], SCHEMA)
    changes = spark.createDataFrame([("a", "x", T, 1, "U"), ("b", "y", T, 2, "I")], SCHEMA)
    once = cdc.delta_upsert(target, changes, ["k"], max_broadcast_rows=bound)
    twice = cdc.delta_upsert(once, changes, ["k"], max_broadcast_rows=bound)
    assert _rows(once) == _rows(twice)


def test_outcomes(spark):
    target = spark.createDataFrame([("a", "s", T, None, None), ("b", "s", T, None, None),
                                    ("c", "s", T, None, None)], SCHEMA)
    changes = spark.createDataFrame([("a", "x", T, 1, "U"), ("b", "x", T - dt.timedelta(seconds=1), 2, "U"),
                                     ("d", "x", T, 3, "I")], SCHEMA)
    out = {r["k"]: r["outcome"] for r in cdc.delta_outcomes(target, changes, ["k"]).collect()}
    assert out == {"a": "update", "b": "stale", "c": "untouched", "d": "insert"}


change_rows = st.lists(st.tuples(st.sampled_from("abcd"), st.integers(0, 3), st.integers(1, 40)),
                       min_size=1, max_size=25)


@settings(max_examples=8, deadline=None)
@given(rows=change_rows, cut=st.integers(0, 25))
def test_batches_apply_in_any_split(spark, rows, cut):
    """With the sequence stored in the target, two batches give the result of one."""
    seen, data = set(), []
    for k, minute, seq in rows:
        if seq in seen:
            continue
        seen.add(seq)
        data.append((k, f"{k}{seq}", T + dt.timedelta(minutes=minute), seq, "U"))
    target = spark.createDataFrame([("a", "base", T, None, None)], SCHEMA)
    changes = spark.createDataFrame(data, SCHEMA)
    whole = cdc.delta_upsert(target, changes, ["k"], max_broadcast_rows=0)
    first = spark.createDataFrame(data[:cut], SCHEMA)
    second = spark.createDataFrame(data[cut:], SCHEMA)
    split = cdc.delta_upsert(cdc.delta_upsert(target, first, ["k"]), second, ["k"])
    assert _rows(whole) == _rows(split)


def test_latest_per_key_plan_limits_before_shuffle(spark, capsys):
    changes = spark.createDataFrame([("a", "x", T, 1, "U")], SCHEMA).withColumn("pad", F.lit(1))
    cdc.latest_per_key(changes, ["k"]).explain()
    plan = capsys.readouterr().out
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_small_batch_never_shuffles_the_target(spark, capsys):
    target = spark.createDataFrame([("a", "stored", T, None, None)], SCHEMA)
    changes = spark.createDataFrame([("a", "x", T, 1, "U"), ("b", "y", T, 2, "I")], SCHEMA)
    cdc.delta_upsert(target, changes, ["k"]).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan


PSCHEMA = SCHEMA + ", part string"


@STRATEGIES
def test_outcome_counts(spark, bound):
    target = spark.createDataFrame([("a", "s", T, None, None), ("b", "s", T, None, None),
                                    ("c", "s", T, None, None), ("e", "s", T, None, None)], SCHEMA)
    changes = spark.createDataFrame([("a", "x", T, 1, "U"), ("b", "x", T - dt.timedelta(seconds=1), 2, "U"),
                                     ("d", "x", T, 3, "I"), ("d", "y", T, 4, "U")], SCHEMA)
    got = {r["outcome"]: r["keys"] for r in cdc.delta_outcome_counts(target, changes, ["k"],
                                                                    max_broadcast_rows=bound).collect()}
    assert got == {"update": 1, "stale": 1, "insert": 1, "untouched": 2}


def test_upsert_broadcasts_keys_but_no_texts(spark, capsys):
    target = spark.createDataFrame([("a", "stored", T, None, None)], SCHEMA)
    changes = spark.createDataFrame([("a", "x", T, 1, "U"), ("b", "y", T, 2, "I")], SCHEMA)
    cdc.delta_upsert(target, changes, ["k"]).explain("formatted")
    sent = re.findall(r"BroadcastExchange\s*\nInput \[\d+\]: \[(.*?)\]", capsys.readouterr().out)
    assert len(sent) == 3 and not any("v#" in columns for columns in sent)
