"""Extraction and load jobs of the order tables.

Each job takes the folder of the source tables and returns a DataFrame; the
jobs that land data write through the landing zone and return the landed
table as stored.  ``*_SQL`` constants state the same results in plain SQL
over the source tables, for checking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ferry.operators import extract
from ferry.plans import loads
from ferry.plans.orders import specs
from ferry.sources import CHANGE_FETCH_SIZE, extract_scan
from ferry.spec import ColumnSpec

HEAD_COLUMNS = ("client, doc_no, doc_type, sales_org, sold_to, created_by, created_on, changed_by, "
                "net_value, currency, header_text, change_ts")
ITEM_COLUMNS = ("client, doc_no, item_no, material, item_text, quantity, unit, net_value, plant, "
                "reject_reason, created_by, created_on, change_ts")


def extract_scan_head(spark: SparkSession, source_dir: str) -> DataFrame:
    """The header snapshot source with its declared schema, rows as stored."""
    return specs.source(spark, source_dir).table("doc_head")


EXTRACT_SCAN_HEAD_SQL = f"SELECT {HEAD_COLUMNS} FROM doc_head"


def extract_scan_hist(spark: SparkSession, source_dir: str) -> DataFrame:
    """The header change source, fetched 2,000 rows a round trip where the
    source is remote; repeated rows stay repeated, flags are not read."""
    src = specs.source(spark, source_dir)
    return extract_scan(spark, src.spec("doc_head_hist", fetch_size=CHANGE_FETCH_SIZE))


EXTRACT_SCAN_HIST_SQL = f"SELECT change_seq, {HEAD_COLUMNS}, dml_flag FROM doc_head_hist"


def extract_columns_head(spark: SparkSession, source_dir: str) -> DataFrame:
    """Column trim: header_text, sold_to and doc_no flagged not required; the
    key doc_no stays anyway."""
    flagged = {"header_text", "sold_to", "doc_no"}
    cols = [ColumnSpec(c.name, c.position, c.is_key, c.name not in flagged) for c in specs.HEAD.columns]
    return extract.extract_columns(extract_scan_head(spark, source_dir), cols)


EXTRACT_COLUMNS_HEAD_SQL = """
SELECT client, doc_no, doc_type, sales_org, created_by, created_on, changed_by, net_value, currency, change_ts
FROM doc_head
"""

FILTER_TIME = "change_ts >= TIMESTAMP '2026-01-01 00:00:00 UTC'"
FILTER_OTHER = "currency = 'EUR' OR sales_org = '3100'"


def extract_filter_head(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headers changed since 2026 that are in EUR or sales org 3100; both
    filters must hold, so the OR stays inside the second one."""
    return extract.extract_filter(extract_scan_head(spark, source_dir), FILTER_TIME, FILTER_OTHER)


EXTRACT_FILTER_HEAD_SQL = f"""
SELECT {HEAD_COLUMNS} FROM doc_head
WHERE change_ts >= TIMESTAMPTZ '2026-01-01 00:00:00+00' AND (currency = 'EUR' OR sales_org = '3100')
"""


def extract_items_by_parent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items of large standard or contract orders, without header columns."""
    src = specs.source(spark, source_dir)
    return extract.extract_by_parent(
        src.doc_item, src.doc_head, "c.client = p.client AND c.doc_no = p.doc_no",
        "p.doc_type IN ('OR', 'ZCON') AND p.net_value > 1000.00")


EXTRACT_ITEMS_BY_PARENT_SQL = f"""
SELECT {ITEM_COLUMNS} FROM doc_item c
WHERE EXISTS (SELECT 1 FROM doc_head p WHERE c.client = p.client AND c.doc_no = p.doc_no
              AND p.doc_type IN ('OR', 'ZCON') AND p.net_value > 1000.00)
"""

TRIAL_ROWS = 1000


def extract_limit_head(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trial extraction: the 1,000 headers with the lowest (client, doc_no)."""
    return extract.extract_limit(extract_scan_head(spark, source_dir), TRIAL_ROWS, specs.HEADER_KEYS)


EXTRACT_LIMIT_HEAD_SQL = f"SELECT {HEAD_COLUMNS} FROM doc_head ORDER BY client, doc_no LIMIT {TRIAL_ROWS}"


def full_load_head(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full load of headers created since 2024 that are not quotations, header
    text dropped, stamped with the load time; replaces ``doc_head_pr1``."""
    zone = specs.landing(spark)
    name = loads.full_load(zone, extract_scan_head(spark, source_dir), specs.HEAD, specs.load_ts())
    return zone.table(name)


LOAD_TS_SQL = "TIMESTAMPTZ '2026-10-01 02:00:00+00'"

FULL_LOAD_HEAD_SQL = f"""
SELECT client, doc_no, doc_type, sales_org, sold_to, created_by, created_on, changed_by, net_value, currency,
       change_ts, {LOAD_TS_SQL} AS load_ts
FROM doc_head
WHERE created_on >= DATE '2024-01-01' AND doc_type <> 'ZQT'
"""


def full_load_item(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full load of items whose header passes the header load filters, item
    text dropped; replaces ``doc_item_pr1``."""
    src = specs.source(spark, source_dir)
    zone = specs.landing(spark)
    name = loads.full_load(zone, src.doc_item, specs.ITEM, specs.load_ts(), parent=src.doc_head)
    return zone.table(name)


FULL_LOAD_ITEM_SQL = f"""
SELECT client, doc_no, item_no, material, quantity, unit, net_value, plant, reject_reason, created_by,
       created_on, change_ts, {LOAD_TS_SQL} AS load_ts
FROM doc_item c
WHERE EXISTS (SELECT 1 FROM doc_head p WHERE c.client = p.client AND c.doc_no = p.doc_no
              AND p.created_on >= DATE '2024-01-01' AND p.doc_type <> 'ZQT')
"""


def add_change_flag_item(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land all items with the load time, then add the change-flag column in
    place when missing (running the step again changes nothing)."""
    zone = specs.landing(spark)
    name = specs.ITEM.landed_name
    zone.swap_in(specs.with_load_columns(specs.source(spark, source_dir).doc_item, flag=False), name)
    loads.add_change_flag(zone, name)
    return zone.table(name)


ADD_CHANGE_FLAG_ITEM_SQL = f"""
SELECT {ITEM_COLUMNS}, {LOAD_TS_SQL} AS load_ts, CAST(NULL AS VARCHAR) AS dml_flag FROM doc_item
"""


def reload_swap_item(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reload every item into staging and swap it live, the previous live table
    becoming the only backup."""
    zone = specs.landing(spark)
    name = specs.ITEM.landed_name
    zone.swap_in(specs.with_load_columns(specs.source(spark, source_dir).doc_item, flag=False), name)
    return zone.table(name)


RELOAD_SWAP_ITEM_SQL = f"SELECT {ITEM_COLUMNS}, {LOAD_TS_SQL} AS load_ts FROM doc_item"


def reload_extension_head(spark: SparkSession, source_dir: str) -> DataFrame:
    """Header reload through staging and swap, then the change-flag column."""
    zone = specs.landing(spark)
    name = loads.reload_extension(zone, extract_scan_head(spark, source_dir), specs.HEAD, specs.load_ts())
    return zone.table(name)


RELOAD_EXTENSION_HEAD_SQL = f"""
SELECT client, doc_no, doc_type, sales_org, sold_to, created_by, created_on, changed_by, net_value, currency,
       change_ts, {LOAD_TS_SQL} AS load_ts, CAST(NULL AS VARCHAR) AS dml_flag
FROM doc_head
WHERE created_on >= DATE '2024-01-01' AND doc_type <> 'ZQT'
"""
