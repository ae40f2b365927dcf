"""The past of the order headers: versions with validity periods, and an event log for process analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.operators import masking
from ferry.operators.history import changed_columns, validity_periods, version_at, with_previous
from ferry.plans.orders import specs

VERSION_COLUMNS = ["client", "doc_no", "doc_type", "sales_org", "sold_to", "created_by", "created_on", "changed_by", "net_value",
                   "currency", "header_text"]
TRACKED_COLUMNS = ["doc_type", "sales_org", "sold_to", "net_value", "currency", "header_text"]


def head_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of every header with the period in which it was valid.

    A delete ends the version before it and leaves a gap, or no current version.
    """
    src = specs.source(spark, source_dir)
    # The snapshot has no sequence number, so at one instant every logged change beats it.
    versions = src.doc_head_hist.unionByName(src.doc_head, allowMissingColumns=True)
    periods = validity_periods(versions, specs.HEADER_KEYS, "change_ts", ["change_seq"])
    return periods.where(~F.col("dml_flag").eqNullSafe("D")).select(*VERSION_COLUMNS, "valid_from", "valid_to")


HEAD_HISTORY_SQL = f"""
WITH v AS (
  SELECT *, 1 AS logged FROM doc_head_hist
  UNION ALL BY NAME SELECT *, 0 AS logged FROM doc_head),
counted AS (
  SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY client, doc_no, change_ts ORDER BY logged DESC, change_seq DESC) = 1),
periods AS (SELECT *, lead(change_ts) OVER (PARTITION BY client, doc_no ORDER BY change_ts) AS valid_to FROM counted)
SELECT {', '.join(VERSION_COLUMNS)}, change_ts AS valid_from, valid_to FROM periods WHERE dml_flag IS DISTINCT FROM 'D'
"""


def process_event_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every header change with its activity, what it changed, the wait before it and the kind of user; no names."""
    src = specs.source(spark, source_dir)
    rows = src.doc_head_hist.select("change_seq", *specs.HEADER_KEYS, "change_ts", "dml_flag", "changed_by", *TRACKED_COLUMNS)
    events = with_previous(rows, specs.HEADER_KEYS, "change_ts", "change_seq", TRACKED_COLUMNS)
    wait = F.floor((F.unix_micros("change_ts") - F.unix_micros("previous.change_ts")) / F.lit(1_000_000))
    activity = F.when(F.col("dml_flag") == "I", "create").when(F.col("dml_flag") == "D", "delete").otherwise("change")
    events = events.select("change_seq", *specs.HEADER_KEYS, "change_ts", activity.alias("activity"),
                           changed_columns(TRACKED_COLUMNS).alias("changed_columns"), wait.alias("wait_seconds"), "changed_by")
    typed = masking.enrich_user_type(events, "changed_by", "client", specs.identity_lookups(src, with_org=False))
    return typed.withColumnRenamed("user_type_changed_by", "user_type").drop("changed_by")


_DIFFERENCES_SQL = ", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in TRACKED_COLUMNS)

PROCESS_EVENT_LOG_SQL = f"""
WITH h AS (SELECT DISTINCT ON (change_seq) * FROM doc_head_hist),
e AS (
  SELECT *, lag(change_seq) OVER w AS before, concat_ws(',', {_DIFFERENCES_SQL}) AS differences,
         (epoch_us(change_ts) - epoch_us(lag(change_ts) OVER w)) // 1000000 AS wait_seconds
  FROM h WINDOW w AS (PARTITION BY client, doc_no ORDER BY change_ts, change_seq))
SELECT e.change_seq, e.client, e.doc_no, e.change_ts,
       CASE e.dml_flag WHEN 'I' THEN 'create' WHEN 'D' THEN 'delete' ELSE 'change' END AS activity,
       CASE WHEN before IS NOT NULL THEN differences END AS changed_columns, e.wait_seconds,
       CASE WHEN e.changed_by IN (SELECT bot_id FROM bot_list) THEN 'R' ELSE u.user_type END AS user_type
FROM e LEFT JOIN (SELECT DISTINCT ON (client, user_name) * FROM sys_users WHERE source = '{specs.SOURCE}') u
  ON u.client = e.client AND u.user_name = e.changed_by
"""


STATE_COLUMNS = ["doc_type", "sold_to", "net_value", "currency"]


def items_with_header_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each item with its header as it stood when the item last changed.

    ``header_state``: known, deleted by then, unlogged if the header only has later versions, none if it has no version.
    """
    src = specs.source(spark, source_dir)
    versions = src.doc_head_hist.unionByName(src.doc_head, allowMissingColumns=True)
    items = src.doc_item.select(*specs.ITEM_KEYS, "change_ts")
    found = version_at(items, versions, specs.HEADER_KEYS, "change_ts", ["change_seq"], ["dml_flag", *STATE_COLUMNS])
    state = (F.when(F.col("version").isNull(), F.when(F.col("versioned"), "unlogged").otherwise("none"))
             .when(F.col("version.dml_flag") == "D", "deleted").otherwise("known"))
    known = [F.when(F.col("header_state") == "known", F.col(f"version.{c}")).alias("header_net_value" if c == "net_value" else c) for c in STATE_COLUMNS]
    return found.withColumn("header_state", state).select(*specs.ITEM_KEYS, "change_ts", "header_state",
                                                          F.col("version.change_ts").alias("header_change_ts"), *known)


ITEMS_WITH_HEADER_STATE_SQL = """
WITH v AS (SELECT client, doc_no, change_ts, 1 AS logged, change_seq, dml_flag, doc_type, sold_to, net_value, currency FROM doc_head_hist
           UNION ALL SELECT client, doc_no, change_ts, 0, NULL, NULL, doc_type, sold_to, net_value, currency FROM doc_head),
counted AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY client, doc_no, change_ts ORDER BY logged DESC, change_seq DESC) = 1),
j AS (SELECT i.client, i.doc_no, i.item_no, i.change_ts, v.change_ts AS header_change_ts, v.doc_type, v.sold_to, v.net_value, v.currency,
             CASE WHEN v.change_ts IS NOT NULL THEN CASE WHEN v.dml_flag = 'D' THEN 'deleted' ELSE 'known' END
                  WHEN EXISTS (SELECT 1 FROM counted c WHERE c.client = i.client AND c.doc_no = i.doc_no) THEN 'unlogged' ELSE 'none' END AS header_state
      FROM doc_item i ASOF LEFT JOIN counted v ON i.client = v.client AND i.doc_no = v.doc_no AND i.change_ts >= v.change_ts)
SELECT client, doc_no, item_no, change_ts, header_state, header_change_ts, CASE WHEN header_state = 'known' THEN doc_type END AS doc_type,
       CASE WHEN header_state = 'known' THEN sold_to END AS sold_to, CASE WHEN header_state = 'known' THEN net_value END AS header_net_value,
       CASE WHEN header_state = 'known' THEN currency END AS currency
FROM j
"""
