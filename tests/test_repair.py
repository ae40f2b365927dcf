"""Repairs by key range: only ranges that differ are read and written again."""

from __future__ import annotations

from pyspark.sql import functions as F

from ferry.plans import repair
from ferry.plans.orders import repairs, specs
from ferry.sinks import LandingZone


def test_a_second_repair_finds_nothing(spark, odd):
    assert repairs.repair_landed_head(spark, odd).count() > 0
    src, zone = specs.source(spark, odd), LandingZone.for_session(spark, repairs.DATABASE)
    again = repair.repair_landed(zone, "doc_head_pr1", src.doc_head_hist, specs.HEADER_KEYS, src.doc_head.columns, repairs.key_range())
    assert again.count() == 0


def test_only_differing_ranges_are_rewritten_and_emptied_ones_lose_their_rows(spark):
    zone, key_range = LandingZone.for_session(spark, "repair_tests"), F.concat(F.lit("r"), (F.col("k") / 10).cast("int"))
    rows = spark.range(40).selectExpr("id k", "IF(id % 2 = 0, 'a', NULL) x", "IF(id % 2 = 0, NULL, 'a') y", "timestamp_seconds(5) change_ts")
    zone.swap_in(repair.in_ranges(rows, key_range), "t", partition_by=[repair.RANGE])
    log = rows.where("k IN (3, 20)").selectExpr("k", "y x", "x y", "change_ts", "1L change_seq", "'U' dml_flag").unionByName(
        rows.where("k BETWEEN 10 AND 19").selectExpr("*", "2L change_seq", "'D' dml_flag"))
    before = set(zone.table("t").inputFiles())
    found = repair.repair_landed(zone, "t", log, ["k"], ["k", "x", "y", "change_ts"], key_range)
    assert {(r.k, r.repair) for r in found.collect()} == {(3, "update"), (20, "update")} | {(k, "delete") for k in range(10, 20)}
    assert zone.table("t").count() == 30 and zone.table("t").where("k IN (3, 20) AND x <=> IF(k = 3, 'a', NULL)").count() == 2
    kept = before & set(zone.table("t").inputFiles())
    assert kept and all("key_range=r3" in f for f in kept)
