"""Purges: NULL predicates, orphans, several parents, dry-run counts, windows."""

from __future__ import annotations

import datetime as dt

from ferry.operators import retention

CHILD = "client string, doc string, item string"
PARENT = "client string, doc string, kind string"


def test_predicate_true_false_null(spark):
    df = spark.createDataFrame([(1, "x"), (2, "y"), (3, None)], "id int, kind string")
    assert sorted(r["id"] for r in retention.purge_by_time(df, "kind = 'x'").collect()) == [2, 3]


def test_parent_rule_orphans_and_several_parents(spark):
    child = spark.createDataFrame([("1", "A", "10"), ("1", "B", "10"), ("1", "C", "10"), ("1", "D", "10")], CHILD)
    parent = spark.createDataFrame([("1", "A", "old"), ("1", "B", "new"), ("1", "D", "old"), ("1", "D", "new"),
                                    ("1", "E", None)], PARENT)
    survivors = retention.purge_by_parent(child, parent, ["client", "doc"], "kind = 'old'")
    assert sorted(r["doc"] for r in survivors.collect()) == ["B", "C"]
    counts = retention.purge_count(child, {"parent": retention.Present(parent, ("client", "doc"), "kind = 'old'")})
    assert {r["rule"]: r["deleted_rows"] for r in counts.collect()} == {"parent": 2}


def test_row_meeting_two_rules_is_deleted_once_counted_twice(spark):
    df = spark.createDataFrame([(1, "ZQT", 2020), (2, "OR", 2020), (3, "OR", 2026), (4, None, None)],
                               "id int, kind string, year int")
    rules = {"time": "year < 2024", "general": "kind = 'ZQT'"}
    survivors = retention.purge_by_filter(df, list(rules.values()))
    assert sorted(r["id"] for r in survivors.collect()) == [3, 4]
    counts = {r["rule"]: r["deleted_rows"] for r in retention.purge_count(df, rules).collect()}
    assert counts == {"time": 2, "general": 1}
    assert survivors.count() + 2 == df.count()


def test_missing_partner_rule(spark):
    heads = spark.createDataFrame([("1", "A", "x"), ("1", "B", "x")], PARENT)
    items = spark.createDataFrame([("1", "A", "10"), ("1", "A", "20")], CHILD)
    out = retention.purge_by_filter(heads, [retention.Missing(items, ("client", "doc"))])
    assert [r["doc"] for r in out.collect()] == ["A"]


def test_window_starts():
    as_of = dt.date(2026, 10, 1)
    assert retention.window_start(as_of, 13) == dt.date(2025, 9, 1)
    assert retention.window_start(as_of, 25) == dt.date(2024, 9, 1)
    assert retention.window_start(as_of, 31) == dt.date(2024, 3, 1)
    assert retention.window_start(dt.date(2026, 1, 31), 1) == dt.date(2025, 12, 1)


def test_window_forms(spark):
    df = spark.createDataFrame([(dt.date(2023, 12, 31),), (dt.date(2024, 1, 1),), (dt.date(2024, 3, 1),),
                                (dt.date(2026, 9, 30),), (None,)], "d date")
    as_of = dt.date(2026, 10, 1)

    def kept(months, form):
        return sorted(r["d"] for r in retention.retention_window(df, "d", as_of, months, form).collect())

    assert kept(31, "start_date") == [dt.date(2024, 3, 1), dt.date(2026, 9, 30)]
    assert kept(25, "start_year") == [dt.date(2024, 1, 1), dt.date(2024, 3, 1), dt.date(2026, 9, 30)]
    assert kept(31, "years") == [dt.date(2024, 1, 1), dt.date(2024, 3, 1), dt.date(2026, 9, 30)]
