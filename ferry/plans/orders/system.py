"""A whole run of system PR1 over order headers and items, published to the sales analysts."""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.operators import timezones
from ferry.plans import system_run
from ferry.plans.orders import governance, publishing, specs
from ferry.plans.orders.timezone import DIM_TABLE
from ferry.sinks import LandingZone

# Runs of the whole system keep their tables apart from those of single jobs.
DATABASE = "pr1_system"
PUBLISHED = ["table_name", "client", "doc_no", "item_no", "change_ts", "dml_flag", "created_by", "user_type_created_by"]


def order_tables(spark: SparkSession, source_dir: str) -> system_run.SystemTables:
    src = specs.source(spark, source_dir)
    head, item = specs.HEAD.name, specs.ITEM.name
    return system_run.SystemTables(
        specs=[specs.HEAD, specs.ITEM], sources={head: src.doc_head, item: src.doc_item}, changes={head: src.doc_head_hist},
        redact={head: partial(governance.redacted_view_head_frame, src), item: partial(governance.redacted_view_item_frame, src)},
        anonymize={head: partial(governance.anonymized_view_head_frame, src), item: partial(governance.anonymized_view_item_frame, src)},
        dimensions={DIM_TABLE: timezones.tz_dimension(src.sys_users, src.client_tz, specs.zone_rules(src))})


def run_orders(spark: SparkSession, source_dir: str, run_id: str) -> DataFrame:
    """Run the unfinished steps of ``run_id``; returns what the consumers then read of headers and items."""
    zone = LandingZone.for_session(spark, DATABASE)
    system_run.run_system(zone, order_tables(spark, source_dir), specs.SYSTEM, run_id, specs.load_ts(),
                          lambda: publishing.publish_governed(spark, zone))
    return published(spark)


def published(spark: SparkSession) -> DataFrame:
    """Headers and items as the sales analysts see them."""
    consumer = LandingZone.for_session(spark, specs.CONSUMER)
    heads = consumer.table("doc_head_pr1_anon").withColumns({"table_name": F.lit("doc_head"), "item_no": F.lit(None).cast("string")})
    items = consumer.table("doc_item_pr1_anon").withColumn("table_name", F.lit("doc_item"))
    return heads.select(*PUBLISHED).unionByName(items.select(*PUBLISHED))


def full_system_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """A fresh run through all steps (a new run id each call)."""
    return run_orders(spark, source_dir, str(uuid.uuid4()))


FULL_SYSTEM_RUN_SQL = """
WITH t AS (SELECT client, doc_no, doc_type, created_by, created_on, change_ts, CAST(NULL AS VARCHAR) AS dml_flag FROM doc_head
           WHERE created_on >= DATE '2024-01-01' AND doc_type <> 'ZQT'),
w AS (SELECT * FROM doc_head_hist WHERE change_ts >= (SELECT max(change_ts) - INTERVAL 10 MINUTE FROM t)
      QUALIFY row_number() OVER (PARTITION BY client, doc_no ORDER BY change_ts DESC, change_seq DESC) = 1),
applied AS (SELECT w.client, w.doc_no, w.doc_type, w.created_by, w.created_on, w.change_ts, w.dml_flag FROM w
            LEFT JOIN t USING (client, doc_no) WHERE t.change_ts IS NULL OR w.change_ts >= t.change_ts),
heads AS (SELECT * FROM t ANTI JOIN applied USING (client, doc_no) UNION ALL SELECT * FROM applied),
items AS (SELECT i.* FROM doc_item i SEMI JOIN t USING (client, doc_no)
          ANTI JOIN (SELECT * FROM heads WHERE created_on < DATE '2024-09-01') USING (client, doc_no)),
kept AS (SELECT * FROM heads WHERE coalesce(created_on >= DATE '2024-09-01', true) AND coalesce(doc_type <> 'ZQT', true)),
users AS (SELECT DISTINCT ON (client, user_name) client, user_name, user_type FROM sys_users WHERE source = 'PR1'),
bots AS (SELECT DISTINCT bot_id FROM bot_list)
SELECT 'doc_head' AS table_name, k.client, k.doc_no, CAST(NULL AS VARCHAR) AS item_no, k.change_ts, k.dml_flag,
       CASE WHEN b.bot_id IS NOT NULL OR u.user_type NOT IN ('A', ' ') THEN k.created_by END AS created_by,
       CASE WHEN b.bot_id IS NOT NULL THEN 'R' ELSE u.user_type END AS user_type_created_by
FROM kept k LEFT JOIN bots b ON b.bot_id = k.created_by LEFT JOIN users u ON u.client = k.client AND u.user_name = k.created_by
UNION ALL
SELECT 'doc_item', i.client, i.doc_no, i.item_no, i.change_ts, NULL, b.bot_id, CASE WHEN b.bot_id IS NOT NULL THEN 'R' ELSE 'A' END
FROM items i LEFT JOIN bots b ON b.bot_id = i.created_by
"""
