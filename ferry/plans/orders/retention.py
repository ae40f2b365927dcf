"""Retention jobs of the order tables: purges, dry runs, rolling windows.

The rules as of 2026-10-01: a header expires when created before the start of
the 25-month window (2024-09-01) or when it is a quotation (``ZQT``); an item
goes with an expiring header.  A rule deletes only where it is TRUE.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.functions import is_true, utc_literal
from ferry.operators import retention
from ferry.operators.lookups import lookup_join
from ferry.plans import loads
from ferry.plans.orders import specs

HEAD_COLS = ("client, doc_no, doc_type, sales_org, sold_to, created_by, created_on, changed_by, net_value, "
             "currency, header_text, change_ts")
ITEM_COLS = ("client, doc_no, item_no, material, item_text, quantity, unit, net_value, plant, reject_reason, "
             "created_by, created_on, change_ts")
KEYS = specs.HEADER_KEYS
EXPIRED = specs.HEAD.purge.time_predicate            # created_on < DATE '2024-09-01'
QUOTATION = specs.HEAD.purge.general_predicates[0]   # doc_type = 'ZQT'
PURGE_BEFORE_SQL = f"DATE '{specs.PURGE_BEFORE.isoformat()}'"


def purge_items_by_parent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items surviving the deletion of items whose header is a quotation."""
    src = specs.source(spark, source_dir)
    return retention.purge_by_parent(src.doc_item, src.doc_head, KEYS, QUOTATION)


PURGE_ITEMS_BY_PARENT_SQL = f"""
SELECT {ITEM_COLS} FROM doc_item c
WHERE NOT EXISTS (SELECT 1 FROM doc_head p WHERE p.client = c.client AND p.doc_no = c.doc_no
                  AND p.doc_type = 'ZQT')
"""


def purge_head_by_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headers surviving the delete-time rule: not changed since 2025 deletes."""
    src = specs.source(spark, source_dir)
    return retention.purge_by_time(src.doc_head, F.col("change_ts") < utc_literal("2025-01-01T00:00:00"))


PURGE_HEAD_BY_TIME_SQL = f"""
SELECT {HEAD_COLS} FROM doc_head
WHERE NOT coalesce(change_ts < TIMESTAMPTZ '2025-01-01 00:00:00+00', false)
"""


def purge_head_by_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headers surviving three ordered general rules: quotations, a blank
    currency, and headers without any item."""
    src = specs.source(spark, source_dir)
    return retention.purge_by_filter(src.doc_head, [
        QUOTATION,
        "currency = ' '",
        retention.Missing(src.doc_item, tuple(KEYS)),
    ])


PURGE_HEAD_BY_FILTER_SQL = f"""
SELECT {HEAD_COLS} FROM doc_head h
WHERE NOT coalesce(doc_type = 'ZQT', false) AND NOT coalesce(currency = ' ', false)
  AND EXISTS (SELECT 1 FROM doc_item i WHERE i.client = h.client AND i.doc_no = h.doc_no)
"""


def _window(spark, source_dir, months, form):
    src = specs.source(spark, source_dir)
    return retention.retention_window(src.doc_head, "created_on", specs.AS_OF, months, form)


def retention_window_start_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headers inside the 13-month window, stated as a start date."""
    return _window(spark, source_dir, specs.HORIZON_SHORT, "start_date")


def retention_window_start_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headers inside the 25-month window, stated as a start year."""
    return _window(spark, source_dir, specs.HORIZON_MID, "start_year")


def retention_window_years(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headers inside the 31-month window, stated as a list of years."""
    return _window(spark, source_dir, specs.HORIZON_LONG, "years")


RETENTION_WINDOW_START_DATE_SQL = f"SELECT {HEAD_COLS} FROM doc_head WHERE created_on >= DATE '2025-09-01'"
RETENTION_WINDOW_START_YEAR_SQL = f"SELECT {HEAD_COLS} FROM doc_head WHERE year(created_on) >= 2024"
RETENTION_WINDOW_YEARS_SQL = f"SELECT {HEAD_COLS} FROM doc_head WHERE year(created_on) IN (2024, 2025, 2026)"


def _rules(head: DataFrame):
    """Header rules (time, general) and the item parent rule over the headers."""
    head_rules = {"time": EXPIRED, "general": QUOTATION}
    item_rules = {"parent": retention.Present(head, tuple(KEYS), EXPIRED)}
    return head_rules, item_rules


def retention_purge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land headers and items whole, purge both by the retention rules (the
    item rule sees headers as they were before the run), write the survivors
    back through staging and drop the backups that still hold purged rows.
    Returns the surviving keys of both tables."""
    src = specs.source(spark, source_dir)
    zone = specs.landing(spark)
    head_name, item_name = specs.HEAD.landed_name, specs.ITEM.landed_name
    loads.land(zone, specs.with_load_columns(src.doc_head), specs.HEAD)
    zone.swap_in(specs.with_load_columns(src.doc_item), item_name)

    def survivors() -> dict[str, DataFrame]:
        head, item = zone.table(head_name), zone.table(item_name)
        head_rules, item_rules = _rules(head)
        return {head_name: retention.purge_by_filter(head, list(head_rules.values())),
                item_name: retention.purge_by_filter(item, list(item_rules.values()))}

    loads.purge_tables(zone, [head_name, item_name], survivors)
    heads = zone.table(head_name).select(F.lit("doc_head").alias("table_name"), "client", "doc_no",
                                         F.lit(None).cast("string").alias("item_no"))
    items = zone.table(item_name).select(F.lit("doc_item").alias("table_name"), "client", "doc_no", "item_no")
    return heads.unionByName(items)


RETENTION_PURGE_SQL = f"""
SELECT 'doc_head' AS table_name, client, doc_no, CAST(NULL AS VARCHAR) AS item_no FROM doc_head
WHERE NOT coalesce(created_on < {PURGE_BEFORE_SQL}, false) AND NOT coalesce(doc_type = 'ZQT', false)
UNION ALL
SELECT 'doc_item', client, doc_no, item_no FROM doc_item c
WHERE NOT EXISTS (SELECT 1 FROM doc_head p WHERE p.client = c.client AND p.doc_no = c.doc_no
                  AND p.created_on < {PURGE_BEFORE_SQL})
"""

AUDIT_TABLE = "purge_audit"


def purge_counts(head: DataFrame, item: DataFrame) -> DataFrame:
    """Rows each rule would delete, each against the untouched tables."""
    head_rules, item_rules = _rules(head)
    return (retention.purge_count(head, head_rules).select(F.lit("doc_head").alias("table_name"), "rule",
                                                            "deleted_rows")
            .unionByName(retention.purge_count(item, item_rules)
                         .select(F.lit("doc_item").alias("table_name"), "rule", "deleted_rows")))


def purge_dry_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dry run of the retention rules: one count per table and rule, appended
    to the audit table; no data table changes."""
    src = specs.source(spark, source_dir)
    zone = specs.landing(spark)
    counts = purge_counts(src.doc_head, src.doc_item)
    return loads.purge_audit(zone, counts, AUDIT_TABLE, run_id=str(uuid.uuid4()))


PURGE_DRY_RUN_SQL = f"""
SELECT 'doc_head' AS table_name, 'time' AS rule, count(*) FILTER (WHERE created_on < {PURGE_BEFORE_SQL}) AS deleted_rows
FROM doc_head
UNION ALL
SELECT 'doc_head', 'general', count(*) FILTER (WHERE doc_type = 'ZQT') FROM doc_head
UNION ALL
SELECT 'doc_item', 'parent', count(*) FROM doc_item c
WHERE EXISTS (SELECT 1 FROM doc_head p WHERE p.client = c.client AND p.doc_no = c.doc_no
              AND p.created_on < {PURGE_BEFORE_SQL})
"""


def purge_impact_by_client(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows the retention purge would delete and keep, per table and client."""
    src = specs.source(spark, source_dir)
    head, item = src.doc_head, src.doc_item
    head_deleted = is_true(F.expr(EXPIRED)) | is_true(F.expr(QUOTATION))
    expired = head.filter(is_true(F.expr(EXPIRED))).select(*KEYS).dropDuplicates(KEYS).withColumn("__del", F.lit(True))
    heads = head.select("client", head_deleted.alias("__del"), F.lit(1).alias("__rows"))
    # One row per document before the join, so a document with very many items costs no more than another.
    items = (item.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("__rows")).join(expired, KEYS, "left")
             .select("client", F.coalesce("__del", F.lit(False)).alias("__del"), "__rows"))

    def summarize(df, name):
        deleted = F.sum(F.when(F.col("__del"), F.col("__rows")).otherwise(0)).cast("bigint")
        return (df.groupBy("client").agg(F.sum("__rows").cast("bigint").alias("total_rows"), deleted.alias("deleted_rows"))
                .select(F.lit(name).alias("table_name"), "client", "total_rows", "deleted_rows",
                        (F.col("total_rows") - F.col("deleted_rows")).alias("kept_rows")))

    return summarize(heads, "doc_head").unionByName(summarize(items, "doc_item"))


PURGE_IMPACT_BY_CLIENT_SQL = f"""
WITH h AS (SELECT client, coalesce(created_on < {PURGE_BEFORE_SQL}, false) OR coalesce(doc_type = 'ZQT', false) AS del
           FROM doc_head),
i AS (SELECT client, EXISTS (SELECT 1 FROM doc_head p WHERE p.client = c.client AND p.doc_no = c.doc_no
                             AND p.created_on < {PURGE_BEFORE_SQL}) AS del FROM doc_item c)
SELECT 'doc_head' AS table_name, client, count(*) AS total_rows, count(*) FILTER (WHERE del) AS deleted_rows,
       count(*) FILTER (WHERE NOT del) AS kept_rows FROM h GROUP BY client
UNION ALL
SELECT 'doc_item', client, count(*), count(*) FILTER (WHERE del), count(*) FILTER (WHERE NOT del)
FROM i GROUP BY client
"""


def orphan_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items whose header is not in the header table."""
    src = specs.source(spark, source_dir)
    heads = src.doc_head.select(*KEYS).dropDuplicates(KEYS)
    return (lookup_join(src.doc_item.select("client", "doc_no", "item_no", "net_value", "change_ts"), heads, KEYS,
                        "left_anti"))


ORPHAN_ITEMS_SQL = """
SELECT client, doc_no, item_no, net_value, change_ts FROM doc_item c
WHERE NOT EXISTS (SELECT 1 FROM doc_head p WHERE p.client = c.client AND p.doc_no = c.doc_no)
"""
