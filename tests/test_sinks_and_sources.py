"""Staged swaps, recovery after a stop, added columns, strict source schemas."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ferry.sinks import BACKUP_SUFFIX, STAGING_SUFFIX, LandingZone
from ferry.sources import SchemaMismatch, SourceFolder, read_declared
from ferry.sources.schemas import DOC_HEAD


@pytest.fixture()
def zone(spark):
    return LandingZone.for_session(spark, "swap_tests")


def _ids(df):
    return sorted(r["id"] for r in df.collect())


def test_swap_keeps_one_backup(spark, zone):
    t = "t_swap"
    for n in (1, 2, 3):
        zone.swap_in(spark.range(n).withColumnRenamed("id", "id"), t)
    assert _ids(zone.table(t)) == [0, 1, 2]
    assert _ids(zone.table(t + BACKUP_SUFFIX)) == [0, 1]
    assert not zone.exists(t + STAGING_SUFFIX)


def test_swap_may_read_the_live_table(spark, zone):
    t = "t_self"
    zone.swap_in(spark.range(3), t)
    zone.swap_in(zone.table(t).filter(F.col("id") > 0), t)
    assert _ids(zone.table(t)) == [1, 2]


def test_run_stopped_after_first_rename_is_completed(spark, zone):
    t = "t_stop"
    zone.swap_in(spark.range(1), t)
    # a run wrote staging and renamed live to backup, then stopped
    zone.write(spark.range(2), t + STAGING_SUFFIX)
    zone.drop(t + BACKUP_SUFFIX)
    zone.rename(t, t + BACKUP_SUFFIX)
    assert not zone.exists(t)
    zone.recover(t)
    assert _ids(zone.table(t)) == [0, 1]
    zone.swap_in(spark.range(2), t)
    assert _ids(zone.table(t)) == [0, 1] and _ids(zone.table(t + BACKUP_SUFFIX)) == [0, 1]


def test_add_column_once(spark, zone):
    t = "t_flag"
    zone.swap_in(spark.range(2), t)
    assert zone.add_column_if_missing(t, "dml_flag") is True
    assert zone.add_column_if_missing(t, "dml_flag") is False
    rows = zone.table(t).collect()
    assert zone.table(t).columns == ["id", "dml_flag"] and all(r["dml_flag"] is None for r in rows)


def test_schema_mismatch_is_rejected(spark, sf001):
    folder = tempfile.mkdtemp(prefix="src-", dir="/tmp")
    bad = SourceFolder(spark, sf001).doc_head.withColumn("net_value", F.col("net_value").cast("double"))
    bad.write.parquet(os.path.join(folder, "doc_head.parquet"))
    with pytest.raises(SchemaMismatch):
        read_declared(spark, os.path.join(folder, "doc_head.parquet"), DOC_HEAD)


def test_text_arrives_unchanged(spark, sf001):
    df = SourceFolder(spark, sf001).doc_head
    assert df.schema.fieldNames() == DOC_HEAD.fieldNames()
    longest = df.agg(F.max(F.length("header_text"))).first()[0]
    assert longest is not None and longest > 0


def _by_part(df):
    return sorted((r["p"], r["v"], r["n"]) for r in df.groupBy("p", "v").agg(F.count(F.lit(1)).alias("n")).collect())


def test_replace_partitions_touches_only_its_partitions(spark, zone):
    t = "t_parts"
    df = spark.range(20).select("id", F.lit("a").alias("v"), (F.col("id") % 4).alias("p"))
    zone.swap_in(df, t, partition_by=["p"])
    zone.swap_in(df, t, partition_by=["p"])          # live table now came from a rename
    zone.replace_partitions(zone.table(t).filter("p = 1").withColumn("v", F.lit("b")), t)
    assert _by_part(zone.table(t)) == [(0, "a", 5), (1, "b", 5), (2, "a", 5), (3, "a", 5)]
    assert not zone.exists(t + STAGING_SUFFIX)


def test_partition_replacement_stopped_after_staging_is_completed(spark, zone):
    t = "t_parts_stop"
    df = spark.range(20).select("id", F.lit("a").alias("v"), (F.col("id") % 4).alias("p"))
    zone.swap_in(df, t, partition_by=["p"])
    # a run staged the new content of partition 2, marked it ready, then stopped
    zone.write(zone.table(t).filter("p = 2").withColumn("v", F.lit("c")), t + STAGING_SUFFIX, ["p"])
    spark.sql(f"ALTER TABLE {zone.qualified(t + STAGING_SUFFIX)} SET TBLPROPERTIES ('ferry.staging.ready' = 'true')")
    zone.recover(t)
    assert _by_part(zone.table(t)) == [(0, "a", 5), (1, "a", 5), (2, "c", 5), (3, "a", 5)]
    assert not zone.exists(t + STAGING_SUFFIX)


def test_high_water_mark_is_cleared_by_other_writes(spark, zone):
    t = "t_mark"
    zone.swap_in(spark.range(3), t)
    assert zone.high_water_mark(t, "change_ts") == (False, None)
    zone.record_high_water_mark(t, "change_ts", 123)
    assert zone.high_water_mark(t, "change_ts") == (True, 123)
    assert zone.high_water_mark(t, "other_ts") == (False, None)
    zone.swap_in(spark.range(4), t)
    assert zone.high_water_mark(t, "change_ts") == (False, None)


def test_delta_run_keeps_mark_and_is_repeatable(spark, sf001):
    from ferry.operators import cdc
    from ferry.plans import loads
    from ferry.plans.orders import changes, specs

    src = specs.source(spark, sf001)
    zone = LandingZone.for_session(spark, "mark_tests")
    name = loads.land(zone, changes._target(src), specs.HEAD)
    known, newest = zone.high_water_mark(name, "change_ts")
    assert known and newest == cdc.read_bound_micros(src.doc_head, "change_ts", dt.timedelta(0))
    loads.delta_load(zone, src.doc_head_hist, specs.HEAD)
    first = sorted(tuple(r) for r in zone.table(name).collect())
    mark = zone.high_water_mark(name, "change_ts")
    assert mark[0] and mark[1] >= newest
    assert mark[1] == cdc.read_bound_micros(zone.table(name), "change_ts", dt.timedelta(0))
    loads.delta_load(zone, src.doc_head_hist, specs.HEAD)
    assert sorted(tuple(r) for r in zone.table(name).collect()) == first
    assert zone.high_water_mark(name, "change_ts") == mark


