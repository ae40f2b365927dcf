"""Reports over the control tables of the replication itself: requests, inventory, column catalogue and step log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.operators import reports
from ferry.operators.intervals import join_within
from ferry.plans.orders.specs import CONSUMER, SYSTEM

# Tables that name people; no consumer gets them.
IDENTITY_TABLES = ("sys_users", "user_org", "person_dept")


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet").withColumnRenamed("source", "system")


def _inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    return _table(spark, source_dir, "inventory").withColumnRenamed("table_name", "landed_name")


def load_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """The tables that sales analytics requested, each marked landed or missing."""
    return reports.load_coverage(_table(spark, source_dir, "requests"), _inventory(spark, source_dir), use_case=CONSUMER)


LOAD_COVERAGE_SQL = f"""
SELECT DISTINCT source AS system, table_name, table_name || '_' || lower(source) AS landed_name,
       CASE WHEN table_name || '_' || lower(source) IN (SELECT table_name FROM inventory) THEN 'landed' ELSE 'missing' END AS status
FROM requests WHERE use_case = '{CONSUMER}'
"""


def sensitive_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """All tables with a required column under a masking policy."""
    return reports.sensitive_tables(_table(spark, source_dir, "column_catalog"))


SENSITIVE_TABLES_SQL = """
SELECT DISTINCT source AS system, table_name FROM column_catalog
WHERE not_required IS DISTINCT FROM 'X' AND policy IN (1, 2, 3, 5, 6) AND column_name <> 'change_ts'
  AND NOT starts_with(column_name, '/') AND NOT starts_with(column_name, '_')
"""


def consumer_column_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which columns each consumer can read, and whether in clear, masked, hashed or removed."""
    return reports.column_exposure(_table(spark, source_dir, "requests"), _inventory(spark, source_dir),
                                   _table(spark, source_dir, "column_catalog"), IDENTITY_TABLES).withColumnRenamed("system", "source")


CONSUMER_COLUMN_EXPOSURE_SQL = f"""
WITH anonymised AS ({SENSITIVE_TABLES_SQL})
SELECT DISTINCT r.use_case, r.source, r.table_name, c.column_name, c.policy,
       CASE WHEN c.policy IS NULL OR c.policy NOT IN (1, 2, 3, 5, 6) THEN 'clear'
            WHEN c.policy = 1 OR NOT EXISTS (SELECT 1 FROM anonymised a WHERE a.system = r.source AND a.table_name = r.table_name)
            THEN 'removed'
            WHEN c.policy = 2 THEN 'user' WHEN c.policy = 3 THEN 'user_org' WHEN c.policy = 5 THEN 'robot' ELSE 'hashed' END AS exposure
FROM requests r JOIN column_catalog c ON c.source = r.source AND c.table_name = r.table_name
WHERE r.table_name NOT IN ('sys_users', 'user_org', 'person_dept') AND c.not_required IS DISTINCT FROM 'X'
  AND r.table_name || '_' || lower(r.source) IN (SELECT table_name FROM inventory)
"""


def run_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every run and system, its unfinished steps, and the one to resume with (-1: none)."""
    return reports.run_status(_table(spark, source_dir, "step_log"), by=("run_id", "system"))


RUN_STATUS_SQL = """
WITH open AS (SELECT DISTINCT run_id, source, step_id FROM step_log WHERE completed IS DISTINCT FROM 'X')
SELECT r.run_id, r.source AS system, coalesce(string_agg(CAST(o.step_id AS VARCHAR), ',' ORDER BY o.step_id), '') AS unfinished_steps,
       coalesce(min(o.step_id), -1) AS next_step
FROM (SELECT DISTINCT run_id, source FROM step_log) r LEFT JOIN open o ON o.run_id = r.run_id AND o.source = r.source
GROUP BY r.run_id, r.source
"""


def run_status_by_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every run, the steps that some system has not finished, and the one to resume with (-1: none)."""
    return reports.run_status(_table(spark, source_dir, "step_log"))


RUN_STATUS_BY_RUN_SQL = """
WITH open AS (SELECT DISTINCT run_id, step_id FROM step_log WHERE completed IS DISTINCT FROM 'X')
SELECT r.run_id, coalesce(string_agg(CAST(o.step_id AS VARCHAR), ',' ORDER BY o.step_id), '') AS unfinished_steps,
       coalesce(min(o.step_id), -1) AS next_step
FROM (SELECT DISTINCT run_id FROM step_log) r LEFT JOIN open o ON o.run_id = r.run_id
GROUP BY r.run_id
"""


def changes_during_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Header changes between the first and the last finished step of a run of PR1: landed headers and items may show different moments."""
    done = _table(spark, source_dir, "step_log").where((F.col("system") == SYSTEM) & (F.col("completed") == "X") & F.col("end_time").isNotNull())
    runs = done.groupBy("run_id").agg(F.min("end_time").alias("began"), F.max("end_time").alias("ended"))
    changes = _table(spark, source_dir, "doc_head_hist").select("change_seq", "client", "doc_no", "change_ts").distinct()
    return join_within(changes, runs, "change_ts", "began", "ended").select("run_id", *changes.columns)


CHANGES_DURING_RUNS_SQL = """
WITH runs AS (SELECT run_id, min(end_time) AS began, max(end_time) AS ended FROM step_log
              WHERE source = 'PR1' AND completed = 'X' AND end_time IS NOT NULL GROUP BY run_id)
SELECT DISTINCT run_id, change_seq, client, doc_no, change_ts FROM doc_head_hist JOIN runs ON change_ts BETWEEN began AND ended
"""
