"""Masking truth table and governed views on hand-built rows.

All user names, zones and ids below are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ferry.operators import masking
from ferry.spec import ColumnSpec

USERS = [("S", "100", "PERSON", "A", "CET"), ("S", "100", "BATCH", "B", None), ("S", "100", "ROBOT", "A", "EST"),
         ("S", "100", "BLANK", " ", " "), ("S", "100", "BATCH", "B", None)]
BOTS = [("ROBOT",), ("GHOSTBOT",), ("ROBOT",)]
CLIENT_TZ = [("S", "100", "UTC"), ("S", "200", "UTC")]
FACTS = [(1, "100", "PERSON"), (2, "100", "BATCH"), (3, "100", "ROBOT"), (4, "100", "GHOSTBOT"),
         (5, "100", "BLANK"), (6, "200", "BATCH"), (7, "100", None)]
# value, type, zone for policies 2/3; value, type for policy 5
EXPECTED_USER = {1: (None, "A", "CET"), 2: ("BATCH", "B", "UTC"), 3: ("ROBOT", "R", "EST"),
                 4: ("GHOSTBOT", "R", "UTC"), 5: (None, " ", " "), 6: (None, None, "UTC"), 7: (None, None, "UTC")}
EXPECTED_BOT_ONLY = {1: (None, "A"), 2: (None, "A"), 3: ("ROBOT", "R"), 4: ("GHOSTBOT", "R"), 5: (None, "A"),
                     6: (None, "A"), 7: (None, "A")}


@pytest.fixture(scope="module", params=[1_000, 0], ids=["broadcast", "salted"])
def lookups(spark, request):
    users = spark.createDataFrame(USERS, "source string, client string, user_name string, user_type string, "
                                         "tzone string")
    bots = spark.createDataFrame(BOTS, "bot_id string")
    ctz = spark.createDataFrame(CLIENT_TZ, "source string, client string, tzone string")
    return masking.IdentityLookups(users=users, bots=bots, client_tz=ctz, max_broadcast_rows=request.param)


@pytest.fixture(scope="module")
def facts(spark):
    return spark.createDataFrame(FACTS, "id int, client string, user string")


def test_user_policy_truth_table(facts, lookups):
    df = masking.mask_user(facts, "user", "client", lookups)
    df = df.join(masking.enrich_user_type(facts, "user", "client", lookups).select("id", "user_type_user"), "id")
    df = df.join(masking.enrich_user_timezone(facts, "user", "client", lookups).select("id", "timezone_user"), "id")
    got = {r["id"]: (r["user"], r["user_type_user"], r["timezone_user"]) for r in df.collect()}
    assert got == EXPECTED_USER


def test_bot_only_truth_table(facts, lookups):
    got = {r["id"]: (r["user"], r["user_type_user"])
           for r in masking.mask_bot_only(facts, "user", lookups).collect()}
    assert got == EXPECTED_BOT_ONLY


def test_sha1_and_clear_code(spark):
    df = spark.createDataFrame([("abc", "abc"), (None, "x")], "a string, b string")
    cols = [ColumnSpec("a", 1, policy=6), ColumnSpec("b", 2, policy=4)]
    out = masking.anonymized_view(df, cols, "client", masking.IdentityLookups(), is_delta=False).collect()
    assert [tuple(r) for r in out] == [("abc", "a9993e364706816aba3e25717850c26c9cd0d89d"), ("x", None)]


def test_mask_null_keeps_type(spark):
    df = spark.createDataFrame([(1, 2.5)], "a int, b double")
    out = masking.mask_null(df, ["b"])
    assert out.schema == df.schema
    assert out.collect()[0]["b"] is None


def test_anonymized_view_keeps_one_row_per_input_and_orders_columns(spark, facts, lookups):
    cols = [ColumnSpec("id", 1, is_key=True), ColumnSpec("client", 2), ColumnSpec("user", 3, policy=2),
            ColumnSpec("note", 4, policy=1)]
    df = facts.withColumn("note", F.lit("secret")).withColumn("load_ts", F.current_timestamp())
    out = masking.anonymized_view(df, cols, "client", lookups, is_delta=True)
    assert out.columns == ["id", "client", "note", "user", "timezone_user", "user_type_user", "load_ts",
                           "dml_flag"]
    rows = out.collect()
    assert len(rows) == len(FACTS)
    assert all(r["note"] is None for r in rows)
    assert {r["id"]: r["user"] for r in rows} == {k: v[0] for k, v in EXPECTED_USER.items()}


def test_redacted_view_has_no_join(spark, facts, capsys):
    cols = [ColumnSpec("id", 1), ColumnSpec("client", 2), ColumnSpec("user", 3, policy=3)]
    out = masking.redacted_view(facts, cols, is_delta=False)
    assert out.columns == ["id", "client", "user"]
    out.explain()
    assert "Join" not in capsys.readouterr().out


def test_no_person_name_survives(spark, facts, lookups):
    """No name of a type-'A' user who is not a robot survives user masking."""
    out = masking.mask_user(facts, "user", "client", lookups)
    assert "PERSON" not in {r["user"] for r in out.collect()}


def test_unknown_policy_strict(spark):
    df = spark.createDataFrame([("x",)], "a string")
    with pytest.raises(ValueError):
        masking.redacted_view(df, [ColumnSpec("a", 1, policy=9)], is_delta=False, strict=True)
    assert masking.redacted_view(df, [ColumnSpec("a", 1, policy=9)], is_delta=False).collect()[0]["a"] == "x"


def test_anonymized_view_with_shuffled_salted_lookups(spark, odd, capsys):
    """Lookups over their broadcast bound are joined with salted keys; the
    result is the same rows."""
    from ferry.plans.orders import governance, specs
    from tests.oracle import assert_same, duckdb_over

    src = specs.source(spark, odd)
    lk = masking.IdentityLookups(users=src.sys_users, bots=src.bot_list, client_tz=src.client_tz,
                                 user_org=src.user_org, person_dept=src.person_dept, max_broadcast_rows=0)
    view = masking.anonymized_view(specs.with_load_columns(src.doc_head), specs.HEAD_VIEW_COLUMNS, "client", lk,
                                   is_delta=True)
    view.explain()
    assert "__salt" in capsys.readouterr().out
    assert_same(view, duckdb_over(odd), governance.ANONYMIZED_VIEW_HEAD_SQL)
