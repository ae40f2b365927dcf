"""A run of a whole system that stops at any write, and what its consumers see meanwhile."""

from __future__ import annotations

import pytest

from ferry.plans import own_rules
from ferry.plans.orders import own_rules as orders
from ferry.plans.orders import system
from ferry.sinks import BACKUP_SUFFIX, LandingZone, VersionedCopy
from tests.oracle import assert_same, duckdb_over, rows_of


@pytest.mark.parametrize("stop_at", [8, 16])
def test_consumers_read_whole_results_while_a_run_stops_and_resumes(spark, sf001, monkeypatch, stop_at):
    before = rows_of(system.full_system_run(spark, sf001))
    writes, write = [], LandingZone.write

    def stopping(self, df, table, *layout):
        writes.append(table)
        if len(writes) == stop_at:
            raise InterruptedError(table)
        write(self, df, table, *layout)

    with monkeypatch.context() as m:
        m.setattr(LandingZone, "write", stopping)
        try:
            system.run_orders(spark, sf001, f"stopped-{stop_at}")
        except InterruptedError:
            assert len(writes) == stop_at
    assert rows_of(system.published(spark)) == before
    assert_same(system.run_orders(spark, sf001, f"stopped-{stop_at}"), duckdb_over(sf001), system.FULL_SYSTEM_RUN_SQL)
    zone = LandingZone.for_session(spark, system.DATABASE)
    assert not any(zone.exists(t + BACKUP_SUFFIX) for t in ("doc_head_pr1", "doc_item_pr1"))


def test_items_reloaded_after_a_stopped_purge_go_with_their_expired_headers(spark, sf001, monkeypatch):
    orders.purge_by_own_rules(spark, sf001)
    zone = orders.landing_zone(spark, sf001)
    items = spark.read.parquet(f"{sf001}/doc_item.parquet").selectExpr("*", "current_timestamp() load_ts", "'' dml_flag")
    heads = spark.read.parquet(f"{sf001}/doc_head.parquet").selectExpr("*", "current_timestamp() load_ts", "'' dml_flag")
    zone.swap_in(heads, "doc_head_pr1")
    zone.swap_in(items, "doc_item_pr1")

    def stop(self, a, b):
        if a == "doc_head_pr1_reload":
            raise InterruptedError
        rename(self, a, b)

    rename = LandingZone.rename
    with monkeypatch.context() as m, pytest.raises(InterruptedError):
        m.setattr(LandingZone, "rename", stop)
        own_rules.purge(zone, orders.TABLES, "record_of_a_stopped_purge")
    zone.swap_in(items, "doc_item_pr1")
    own_rules.purge(zone, orders.TABLES, "record_of_the_next_purge")
    expired = heads.where("created_on < DATE '2024-09-01'")
    assert expired.count() and zone.table("doc_item_pr1").join(expired, ["client", "doc_no"], "left_semi").count() == 0


def test_a_copy_can_be_read_while_it_is_replaced(spark):
    zone = LandingZone.for_session(spark, "copies")
    copy = VersionedCopy(zone, "numbers")
    for n in (3, 4, 5):
        copy.replace(spark.range(n))
        old = zone.table("numbers")
        slot = copy.stage(zone.table("numbers").where("id > 0"))
        assert old.count() == zone.table("numbers").count() == n
        copy.switch(slot)
        assert zone.table("numbers").count() == n - 1 and copy.previous().count() == n
    copy.drop_previous()
    assert zone.table("numbers").count() == 4
