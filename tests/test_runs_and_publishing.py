"""Resumable replication runs and publishing to a consumer namespace."""

from __future__ import annotations

import pytest

from ferry.plans.orders import governance, publishing, run, specs
from ferry.plans.runs import StepLog, run_steps
from ferry.sinks import LandingZone
from tests.oracle import assert_same, duckdb_over, rows_of


def test_stopped_run_resumes_with_unfinished_steps(spark):
    zone = LandingZone.for_session(spark, "run_tests")
    log = StepLog(zone)
    done = []

    def step(name, fail=False):
        def action():
            if fail:
                raise RuntimeError("stopped")
            done.append(name)
        return action

    with pytest.raises(RuntimeError):
        run_steps(log, "r1", "S1", [("1", step("a")), ("2", step("b")), ("3", step("c", fail=True)), ("4", step("d"))])
    assert done == ["a", "b"] and log.finished("r1", "S1") == {"1", "2"}
    ran = run_steps(log, "r1", "S1", [("1", step("a")), ("2", step("b")), ("3", step("c")), ("4", step("d"))])
    assert ran == ["3", "4"] and done == ["a", "b", "c", "d"]
    assert run_steps(log, "r1", "S1", [("1", step("a"))]) == []
    assert run_steps(log, "r1", "S2", [("1", step("a"))]) == ["1"]


def test_rerun_of_a_finished_run_keeps_its_table(spark, sf001):
    first = rows_of(run.run_headers(spark, sf001, "fixed-run"))
    again = rows_of(run.run_headers(spark, sf001, "fixed-run"))
    assert first == again
    assert_same(run.run_headers(spark, sf001, "fixed-run"), duckdb_over(sf001), run.REPLICATION_RUN_HEAD_SQL)


def test_publish_retracts_old_views_and_keeps_tables(spark, sf001):
    consumer = LandingZone.for_session(spark, specs.CONSUMER)
    landing = specs.landing(spark)
    landing.swap_in(spark.range(3), "old_source", keep_backup=False)
    spark.sql(f"CREATE OR REPLACE VIEW {consumer.qualified('no_longer_granted')} AS "
              f"SELECT * FROM {landing.qualified('old_source')}")
    consumer.swap_in(spark.range(2), "consumer_table", keep_backup=False)
    manifest = publishing.publish_use_case(spark, sf001)
    names = {r["view_name"]: (r["base"], r["table_name"]) for r in manifest.collect()}
    assert names == {"doc_head_pr1_perf": ("redacted", "doc_head"), "doc_head_pr1_anon": ("anonymized", "doc_head"),
                     "doc_item_pr1_perf": ("redacted", "doc_item"), "doc_item_pr1_anon": ("anonymized", "doc_item"),
                     "tz_dim_pr1": ("timezone", None)}
    present = {t.name: t.tableType for t in consumer.tables()}
    assert "no_longer_granted" not in present
    assert present.get("consumer_table") == "MANAGED"
    assert not any(n.startswith(("sys_users", "user_org", "person_dept")) for n in present)
    con = duckdb_over(sf001)
    assert_same(consumer.table("doc_head_pr1_anon"), con, governance.ANONYMIZED_VIEW_HEAD_SQL)
    assert_same(consumer.table("doc_item_pr1_perf"), con, governance.REDACTED_VIEW_ITEM_SQL)
