"""Refreshed copies equal freshly built ones, whatever changed."""

from __future__ import annotations

from pyspark.sql import functions as F

from ferry.plans import loads
from ferry.plans.orders import specs
from ferry.plans.orders.copies import anonymized_heads
from ferry.sinks import LandingZone


def test_a_refreshed_copy_equals_a_new_one(spark, sf001):
    src, zone = specs.source(spark, sf001), LandingZone.for_session(spark, "governed_copies")
    loads.land(zone, src.doc_head.selectExpr("*", "timestamp_seconds(1) load_ts", "CAST(NULL AS string) dml_flag"), specs.HEAD)
    anonymized_heads(zone, src).build()
    busy = [r[0] for r in src.doc_head.where("created_by > ' '").groupBy("created_by").count().orderBy("count", "created_by").tail(6)]
    users = src.sys_users.withColumn("user_type", F.when(F.col("user_name").isin(busy[:2]), "S").otherwise(F.col("user_type")))
    bots = src.bot_list.where(~F.col("bot_id").isin(busy[2:4])).unionByName(src.bot_list.limit(1).withColumn("bot_id", F.lit(busy[4])))
    src._tables["user_org"] = src.user_org.withColumn("cost_center", F.when(F.col("user_name") == busy[5], "moved").otherwise(F.col("cost_center")))
    src._tables["client_tz"] = src.client_tz.withColumn("tzone", F.when(F.col("client") == "200", "INDIA").otherwise(F.col("tzone")))
    loads.delta_load(zone, src.doc_head_hist, specs.HEAD, load_ts=F.timestamp_seconds(F.lit(2)), delete_flags=["D"])
    copy = anonymized_heads(zone, src, users, bots)
    refreshed = copy.refresh(F.col("load_ts") == F.timestamp_seconds(F.lit(2)))
    fresh = copy.mask(zone.table(copy.landed))
    assert refreshed.columns == fresh.columns
    assert refreshed.count() == fresh.count() and refreshed.exceptAll(fresh).isEmpty()
    kept = copy.with_refresh(["created_by"]).where("refresh = 'kept'").count()
    assert 0 < zone.table(copy.report).count() < fresh.count() and kept > 0
