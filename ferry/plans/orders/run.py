"""One replication run of the order headers: full load, extension, delta
load and purge in that order, resumable by run id."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ferry.operators import retention
from ferry.plans import loads
from ferry.plans.orders import specs
from ferry.plans.runs import StepLog, run_steps

STEP_FULL_LOAD, STEP_EXTENSION, STEP_DELTA_LOAD, STEP_PURGE = "1", "2", "3", "4"


def run_headers(spark: SparkSession, source_dir: str, run_id: str) -> DataFrame:
    """Run the unfinished steps of ``run_id`` for the headers of PR1.

    Every step writes ``doc_head_pr1`` through staging and swap and is then
    logged; restarted with the same run id, only unfinished steps run.
    """
    src = specs.source(spark, source_dir)
    zone = specs.landing(spark)
    spec = specs.HEAD
    name = spec.landed_name

    def purge():
        rules = [spec.purge.time_predicate, *spec.purge.general_predicates]
        loads.purge_tables(zone, [name], lambda: {name: retention.purge_by_filter(zone.table(name), rules)})

    run_steps(StepLog(zone), run_id, specs.SYSTEM, [
        (STEP_FULL_LOAD, lambda: loads.full_load(zone, src.doc_head, spec, specs.load_ts())),
        (STEP_EXTENSION, lambda: loads.add_change_flag(zone, name)),
        (STEP_DELTA_LOAD, lambda: loads.delta_load(zone, src.doc_head_hist, spec, load_ts=specs.load_ts())),
        (STEP_PURGE, purge),
    ])
    return zone.table(name)


def replication_run_head(spark: SparkSession, source_dir: str) -> DataFrame:
    """A fresh replication run of the order headers (a new run id each call)."""
    return run_headers(spark, source_dir, run_id=str(uuid.uuid4()))


REPLICATION_RUN_HEAD_SQL = """
WITH t AS (SELECT client, doc_no, doc_type, sales_org, sold_to, created_by, created_on, changed_by, net_value,
                  currency, change_ts FROM doc_head WHERE created_on >= DATE '2024-01-01' AND doc_type <> 'ZQT'),
w AS (SELECT * FROM doc_head_hist
      WHERE change_ts >= (SELECT max(change_ts) - INTERVAL 10 MINUTE FROM t)
      QUALIFY row_number() OVER (PARTITION BY client, doc_no ORDER BY change_ts DESC, change_seq DESC) = 1),
applied AS (SELECT w.* FROM w LEFT JOIN t ON t.client = w.client AND t.doc_no = w.doc_no
            WHERE t.doc_no IS NULL OR w.change_ts >= t.change_ts),
merged AS (
  SELECT client, doc_no, doc_type, sales_org, sold_to, created_by, created_on, changed_by, net_value, currency,
         change_ts, CAST(NULL AS VARCHAR) AS dml_flag FROM t
  WHERE NOT EXISTS (SELECT 1 FROM applied a WHERE a.client = t.client AND a.doc_no = t.doc_no)
  UNION ALL
  SELECT client, doc_no, doc_type, sales_org, sold_to, created_by, created_on, changed_by, net_value, currency,
         change_ts, dml_flag FROM applied)
SELECT client, doc_no, doc_type, sales_org, sold_to, created_by, created_on, changed_by, net_value, currency,
       change_ts, TIMESTAMPTZ '2026-10-01 02:00:00+00' AS load_ts, dml_flag
FROM merged
WHERE NOT coalesce(created_on < DATE '2024-09-01', false) AND NOT coalesce(doc_type = 'ZQT', false)
"""
