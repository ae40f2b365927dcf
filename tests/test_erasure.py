"""Erased persons are gone from every table, also after a stop, and no list of them stays."""

from __future__ import annotations

import pytest

from ferry.plans.orders import erasure, specs
from ferry.sinks import LandingZone


def test_a_stopped_erasure_ends_the_same(spark, odd, monkeypatch):
    src, zone = specs.source(spark, odd), LandingZone.for_session(spark, erasure.DATABASE)
    gone = erasure.inactive_persons(src.sys_users, src.bot_list).cache()
    rename = LandingZone.rename

    def stop(self, a, b):
        if a == "doc_head_hist_pr1_reload" and self.exists("purge_ready"):
            raise InterruptedError
        rename(self, a, b)

    with monkeypatch.context() as m, pytest.raises(InterruptedError):
        m.setattr(LandingZone, "rename", stop)
        erasure.erase_inactive_persons(spark, odd)
    assert erasure.erase_inactive(zone, src).count() == 0
    assert gone.count() > 0
    for table, columns in [*erasure.NAMING.items(), ("sys_users_pr1", ["user_name"]), ("user_org_pr1", ["user_name"])]:
        for c in columns:
            assert zone.table(table).withColumnRenamed(c, "who").join(gone.withColumnRenamed("user_name", "who"), ["client", "who"]).isEmpty()
    left = {t.name for t in zone.tables() if not t.isTemporary}
    assert left == {*erasure.LANDED.values(), erasure.COPY, erasure.COPY + "_slot_a", "erasure_report"} or left == {
        *erasure.LANDED.values(), erasure.COPY, erasure.COPY + "_slot_b", "erasure_report"}
