"""Landed order headers brought in line with their whole change log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.plans import repair
from ferry.plans.orders import specs
from ferry.sinks import LandingZone

DATABASE = "pr1_repair"


def key_range() -> Column:
    """Headers of one client whose numbers share their first six digits."""
    return F.concat_ws("-", "client", F.substring("doc_no", 1, 6))


def repair_landed_head(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headers that were inserted, updated or deleted so that ``doc_head_pr1`` shows the newest logged versions."""
    src, zone, table = specs.source(spark, source_dir), LandingZone.for_session(spark, DATABASE), specs.HEAD.landed_name
    zone.swap_in(repair.in_ranges(src.doc_head, key_range()), table, partition_by=[repair.RANGE])
    return repair.repair_landed(zone, table, src.doc_head_hist, specs.HEADER_KEYS, src.doc_head.columns, key_range())


REPAIR_LANDED_HEAD_SQL = """
WITH s AS (SELECT * FROM doc_head_hist QUALIFY row_number() OVER (PARTITION BY client, doc_no ORDER BY change_ts DESC, change_seq DESC) = 1),
j AS (SELECT s.client, s.doc_no, t.change_ts AS landed_change_ts, s.change_ts AS source_change_ts,
             CASE WHEN t.doc_no IS NULL THEN CASE WHEN s.dml_flag IS DISTINCT FROM 'D' THEN 'insert' END
                  WHEN t.change_ts > s.change_ts THEN NULL WHEN s.dml_flag = 'D' THEN 'delete'
                  WHEN (s.doc_type, s.sales_org, s.sold_to, s.created_by, s.created_on, s.changed_by, s.net_value, s.currency, s.header_text, s.change_ts)
                       IS DISTINCT FROM (t.doc_type, t.sales_org, t.sold_to, t.created_by, t.created_on, t.changed_by, t.net_value, t.currency,
                                         t.header_text, t.change_ts) THEN 'update' END AS repair
      FROM s LEFT JOIN doc_head t ON t.client = s.client AND t.doc_no = s.doc_no)
SELECT client, doc_no, repair, landed_change_ts, source_change_ts FROM j WHERE repair IS NOT NULL
"""
