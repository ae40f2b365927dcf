"""Purges by the rules of the table specs: governed copies, backups and reruns."""

from __future__ import annotations

from ferry.plans import own_rules
from ferry.plans.orders import own_rules as orders
from ferry.sinks import BACKUP_SUFFIX


def test_half_configured_rules_are_skipped():
    assert own_rules.own_rules(orders.HEAD) == (["time"], ["general"])
    assert own_rules.own_rules(orders.ITEM) == (["parent", "general"], ["time"])


def test_no_purged_row_stays_visible_and_a_rerun_lists_the_same_rows(spark, sf001):
    record = orders.purge_by_own_rules(spark, sf001)
    deleted = {r.row_key for r in record.where("table_name = 'doc_head'").collect()}
    zone = orders.landing_zone(spark, sf001)
    for table in ("doc_head_pr1", "doc_head_pr1_perf", "doc_head_pr1_anon"):
        left = {f"{r.client}/{r.doc_no}" for r in zone.table(table).select("client", "doc_no").collect()}
        assert left and deleted and not left & deleted
        assert not zone.exists(table + BACKUP_SUFFIX)
    name = next(t.name for t in zone.tables() if t.name.startswith("purged_rows_") and zone.table(t.name).count() == record.count())
    before = sorted(map(str, zone.table(name).collect()))
    assert sorted(map(str, own_rules.purge(zone, orders.TABLES, name).collect())) == before
