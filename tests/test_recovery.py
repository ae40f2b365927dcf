"""Change logs of several files, backups, and jobs that stop between two steps."""

from __future__ import annotations

import os

import pytest

from ferry.operators import extract, retention
from ferry.plans import loads
from ferry.plans.orders import changes, extraction, specs, streams
from ferry.sinks import BACKUP_SUFFIX, LandingZone
from tests.oracle import assert_same, duckdb_over


def _rows(df):
    return sorted(map(str, df.collect()))


def test_streams_read_a_log_of_several_files_and_files_added_later(spark, sf001, scratch):
    folder = os.path.join(scratch, "several-files")
    os.makedirs(folder)
    for f in os.listdir(sf001):
        if f != "doc_head_hist.parquet":
            os.symlink(os.path.join(sf001, f), os.path.join(folder, f))
    log = spark.read.parquet(f"{sf001}/doc_head_hist.parquet")
    early, late = log.where("change_seq % 5 > 0"), log.where("change_seq % 5 = 0")
    early.repartition(4).write.parquet(f"{folder}/doc_head_hist.parquet")
    assert streams.redacted_changes_stream(spark, folder).count() == early.count()
    streams.delta_stream_head(spark, folder)
    late.write.mode("append").parquet(f"{folder}/doc_head_hist.parquet")
    con = duckdb_over(sf001)
    assert_same(streams.redacted_changes_stream(spark, folder), con, streams.REDACTED_CHANGES_STREAM_SQL)
    assert_same(streams.delta_stream_head(spark, folder), con, streams.DELTA_STREAM_HEAD_SQL)


def test_full_load_has_the_stated_columns_and_a_delta_keeps_the_table_before_it(spark, sf001):
    zone, name = specs.landing(spark), specs.HEAD.landed_name
    extraction.full_load_head(spark, sf001)
    assert zone.table(name).columns == [c.name for c in specs.HEAD.ordered if c.required or c.is_key] + ["load_ts"]
    changes.delta_load_head(spark, sf001)
    before = zone.table(name + BACKUP_SUFFIX)
    assert before.count() == spark.read.parquet(f"{sf001}/doc_head.parquet").count()


def test_delta_resumes_after_a_stop_between_the_renames(spark, sf001):
    zone = LandingZone.for_session(spark, "stopped_delta")
    src, name = specs.source(spark, sf001), specs.HEAD.landed_name
    loads.land(zone, specs.with_load_columns(src.doc_head), specs.HEAD)
    loads.delta_load(zone, src.doc_head_hist, specs.HEAD)
    want = _rows(zone.table(name))
    zone.rename(name, name + "_reload")
    loads.delta_load(zone, src.doc_head_hist, specs.HEAD)
    assert _rows(zone.table(name)) == want


@pytest.mark.parametrize("stop_at", range(7))
def test_purge_resumes_after_a_stop_at_any_step(spark, monkeypatch, stop_at):
    """Parents 0-4 expire with their items; a stop must not leave items whose parent is already gone."""
    zone = LandingZone.for_session(spark, f"stopped_purge_{stop_at}")
    zone.swap_in(spark.range(10), "heads")
    zone.swap_in(spark.range(30).selectExpr("id % 10 id", "id item"), "items")

    def survivors():
        heads, items = zone.table("heads"), zone.table("items")
        return {"heads": retention.purge_by_time(heads, "id < 5"), "items": retention.purge_by_parent(items, heads, ["id"], "id < 5")}

    steps, rename = [], LandingZone.rename

    def stopping(self, a, b):
        for when in ("before", "after"):
            if len(steps) == stop_at:
                steps.append("stop")
                raise InterruptedError(when)
            steps.append(when)
            if when == "before":
                rename(self, a, b)

    with monkeypatch.context() as m:
        m.setattr(LandingZone, "rename", stopping)
        if stop_at < 6:
            with pytest.raises(InterruptedError):
                loads.purge_tables(zone, ["heads", "items"], survivors)
        else:
            loads.purge_tables(zone, ["heads", "items"], survivors)
    loads.purge_tables(zone, ["heads", "items"], survivors)
    assert sorted(r.id for r in zone.table("heads").collect()) == [5, 6, 7, 8, 9]
    assert sorted(r.item for r in zone.table("items").collect()) == [i for i in range(30) if i % 10 >= 5]


def test_a_condition_beyond_equal_keys_counts(spark):
    child, parent = spark.createDataFrame([(1, 5), (2, 5)], "k int, v int"), spark.createDataFrame([(1, 9), (2, 1)], "k int, v int")
    assert [r.k for r in extract.extract_by_parent(child, parent, "c.k = p.k AND p.v > c.v").collect()] == [1]
