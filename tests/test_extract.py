"""Extraction laws: column trim, two filters, parent semi-join, row cap."""

from __future__ import annotations

from ferry.operators import extract
from ferry.spec import ColumnSpec


def test_column_trim_keeps_keys_and_all_when_nothing_flagged():
    cols = [ColumnSpec("k", 1, is_key=True, required=False), ColumnSpec("a", 2, required=False), ColumnSpec("b", 3)]
    assert extract.kept_columns(cols) == ["k", "b"]
    assert extract.kept_columns([ColumnSpec("a", 2), ColumnSpec("k", 1, is_key=True)]) == ["k", "a"]
    assert extract.kept_columns(cols, extra=["dml_flag"]) == ["k", "b", "dml_flag"]


def test_filters_need_both_true_and_null_drops(spark):
    df = spark.createDataFrame([(1, "EUR", 5), (2, "USD", 5), (3, None, 5), (4, "EUR", None), (5, "EUR", 0)],
                               "id int, cur string, n int")
    out = extract.extract_filter(df, "n > 1", "cur = 'EUR' OR cur = 'GBP'")
    assert sorted(r["id"] for r in out.collect()) == [1]
    assert extract.extract_filter(df).count() == 5
    assert sorted(r["id"] for r in extract.extract_filter(df, other_filter="cur = 'EUR'").collect()) == [1, 4, 5]


def test_parent_semi_join(spark):
    child = spark.createDataFrame([("1", "A", "10"), ("1", "A", "20"), ("1", "B", "10"), ("1", "Z", "10")],
                                  "client string, doc string, item string")
    parent = spark.createDataFrame([("1", "A", "OR"), ("1", "A", "OR"), ("1", "B", "QT"), ("1", "C", "OR")],
                                   "client string, doc string, kind string")
    cond = "c.client = p.client AND c.doc = p.doc"
    free = extract.extract_by_parent(child, parent, cond, "p.kind = 'OR'")
    want = [("1", "A", "10"), ("1", "A", "20")]
    assert sorted(tuple(r) for r in free.collect()) == want
    assert free.columns == child.columns


def test_row_cap(spark):
    df = spark.createDataFrame([(k,) for k in "dcbae"], "k string")
    assert [r["k"] for r in extract.extract_limit(df, 2, ["k"]).collect()] == ["a", "b"]
    assert extract.extract_limit(df, 0).count() == 5


def test_change_flag_added_once(spark):
    df = spark.createDataFrame([(1,)], "id int")
    once = extract.add_change_flag(df)
    assert once.columns == ["id", "dml_flag"] and extract.add_change_flag(once).columns == ["id", "dml_flag"]
