"""Masking, enrichment and governed views of the order tables, and reports
that use them without exposing any person.

Header policies: sold_to 6 (hash), created_by 3 (user with organisation),
changed_by 2 (user), header_text 1 (NULL).  Item policies: created_by 5
(robots only), item_text 4 (clear).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.functions import utc_month
from ferry.operators import masking
from ferry.plans.orders import specs
from ferry.plans.orders.changes import distinct_changes

HEAD_COLS = ("client, doc_no, doc_type, sales_org, sold_to, created_by, created_on, changed_by, net_value, "
             "currency, header_text, change_ts")

# SQL pieces shared by the reference queries: de-duplicated lookups.
LOOKUPS_SQL = """
bots AS (SELECT DISTINCT bot_id FROM bot_list),
users AS (SELECT DISTINCT ON (client, user_name) client, user_name, user_type, tzone FROM sys_users),
ctz AS (SELECT DISTINCT ON (client) client, tzone FROM client_tz),
org AS (SELECT DISTINCT ON (client, user_name) client, user_name, cost_center, address_id, person_id FROM user_org),
dept AS (SELECT DISTINCT ON (client, address_id, person_id) client, address_id, person_id, department
         FROM person_dept WHERE nation = ' ')
"""


def _masked_user_sql(c: str, alias_user: str, alias_bot: str) -> str:
    return (f"CASE WHEN {alias_bot}.bot_id IS NOT NULL THEN {c} "
            f"WHEN {alias_user}.user_name IS NOT NULL AND {alias_user}.user_type IS NOT NULL "
            f"AND {alias_user}.user_type NOT IN ('A', ' ') THEN {c} END")


def mask_null_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headers with customer and free text replaced by typed NULLs."""
    return masking.mask_null(specs.source(spark, source_dir).doc_head, ["sold_to", "header_text"])


MASK_NULL_TEXT_SQL = """
SELECT client, doc_no, doc_type, sales_org, CAST(NULL AS VARCHAR) AS sold_to, created_by, created_on, changed_by,
       net_value, currency, CAST(NULL AS VARCHAR) AS header_text, change_ts FROM doc_head
"""


def mask_user_created_by(spark: SparkSession, source_dir: str) -> DataFrame:
    """Header creators masked: robots and technical users kept, persons and
    unknown users NULL."""
    src = specs.source(spark, source_dir)
    lk = specs.identity_lookups(src, with_org=False)
    return masking.mask_user(src.doc_head.select("client", "doc_no", "created_by"), "created_by", "client", lk)


MASK_USER_CREATED_BY_SQL = f"""
WITH {LOOKUPS_SQL}
SELECT h.client, h.doc_no, {_masked_user_sql('h.created_by', 'u', 'b')} AS created_by
FROM doc_head h LEFT JOIN bots b ON b.bot_id = h.created_by
LEFT JOIN users u ON u.client = h.client AND u.user_name = h.created_by
"""


def mask_bot_only_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item creators kept only when a listed robot, tagged robot or person."""
    src = specs.source(spark, source_dir)
    lk = masking.IdentityLookups(bots=src.bot_list)
    return masking.mask_bot_only(src.doc_item.select("client", "doc_no", "item_no", "created_by"),
                                 "created_by", lk)


MASK_BOT_ONLY_ITEMS_SQL = """
WITH bots AS (SELECT DISTINCT bot_id FROM bot_list)
SELECT i.client, i.doc_no, i.item_no, CASE WHEN b.bot_id IS NOT NULL THEN i.created_by END AS created_by,
       CASE WHEN b.bot_id IS NOT NULL THEN 'R' ELSE 'A' END AS user_type_created_by
FROM doc_item i LEFT JOIN bots b ON b.bot_id = i.created_by
"""


def mask_sha1_sold_to(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer numbers as unsalted SHA-1, still joinable."""
    return masking.mask_sha1(specs.source(spark, source_dir).doc_head.select("client", "doc_no", "sold_to"),
                             ["sold_to"])


MASK_SHA1_SOLD_TO_SQL = "SELECT client, doc_no, sha1(sold_to) AS sold_to FROM doc_head"


def enrich_user_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """User type of the changing user per distinct header change, robots 'R'."""
    src = specs.source(spark, source_dir)
    lk = specs.identity_lookups(src, with_org=False)
    changes = distinct_changes(src.doc_head_hist.select("change_seq", "client", "changed_by"))
    return masking.enrich_user_type(changes, "changed_by", "client", lk).select(
        "change_seq", "client", "changed_by", "user_type_changed_by")


ENRICH_USER_TYPE_SQL = f"""
WITH {LOOKUPS_SQL},
h AS (SELECT DISTINCT change_seq, client, changed_by FROM doc_head_hist)
SELECT h.change_seq, h.client, h.changed_by,
       CASE WHEN b.bot_id IS NOT NULL THEN 'R' ELSE u.user_type END AS user_type_changed_by
FROM h LEFT JOIN bots b ON b.bot_id = h.changed_by
LEFT JOIN users u ON u.client = h.client AND u.user_name = h.changed_by
"""


def enrich_user_timezone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Creator's timezone per header, else the client's default zone."""
    src = specs.source(spark, source_dir)
    lk = specs.identity_lookups(src, with_org=False)
    return masking.enrich_user_timezone(src.doc_head.select("client", "doc_no", "created_by"),
                                        "created_by", "client", lk).select(
        "client", "doc_no", "timezone_created_by")


ENRICH_USER_TIMEZONE_SQL = f"""
WITH {LOOKUPS_SQL}
SELECT h.client, h.doc_no, coalesce(u.tzone, z.tzone) AS timezone_created_by
FROM doc_head h LEFT JOIN users u ON u.client = h.client AND u.user_name = h.created_by
LEFT JOIN ctz z ON z.client = h.client
"""


def enrich_cost_center(spark: SparkSession, source_dir: str) -> DataFrame:
    """Creator's cost centre per header."""
    src = specs.source(spark, source_dir)
    lk = masking.IdentityLookups(user_org=src.user_org, person_dept=src.person_dept)
    return masking.enrich_cost_center(src.doc_head.select("client", "doc_no", "created_by"),
                                      "created_by", "client", lk).select(
        "client", "doc_no", "cost_center_created_by")


ENRICH_COST_CENTER_SQL = f"""
WITH {LOOKUPS_SQL}
SELECT h.client, h.doc_no, o.cost_center AS cost_center_created_by
FROM doc_head h LEFT JOIN org o ON o.client = h.client AND o.user_name = h.created_by
"""


def enrich_department(spark: SparkSession, source_dir: str) -> DataFrame:
    """Creator's department per header, through the default address variant."""
    src = specs.source(spark, source_dir)
    lk = masking.IdentityLookups(user_org=src.user_org, person_dept=src.person_dept)
    return masking.enrich_department(src.doc_head.select("client", "doc_no", "created_by"),
                                     "created_by", "client", lk).select(
        "client", "doc_no", "department_created_by")


ENRICH_DEPARTMENT_SQL = f"""
WITH {LOOKUPS_SQL}
SELECT h.client, h.doc_no, d.department AS department_created_by
FROM doc_head h LEFT JOIN org o ON o.client = h.client AND o.user_name = h.created_by
LEFT JOIN dept d ON d.client = o.client AND d.address_id = o.address_id AND d.person_id = o.person_id
"""


def docs_by_user_type_department(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headers since 2024 per creator type and department, and how many of them
    keep a visible (robot or technical) creator name."""
    src = specs.source(spark, source_dir)
    lk = specs.identity_lookups(src)
    heads = src.doc_head.filter(F.col("created_on") >= F.lit("2024-01-01").cast("date")) \
        .select("client", "doc_no", "created_by")
    heads = lk.attach_org(lk.attach_user(lk.attach_bot(heads, "created_by"), "created_by", "client"),
                          "created_by", "client")
    return (heads.select(masking.user_type_expr("created_by").alias("user_type_created_by"),
                         F.col("__dept_created_by").alias("department_created_by"),
                         masking.masked_user_expr("created_by").alias("masked"))
            .groupBy("user_type_created_by", "department_created_by")
            .agg(F.count(F.lit(1)).alias("docs"), F.count("masked").alias("named")))


DOCS_BY_USER_TYPE_DEPARTMENT_SQL = f"""
WITH {LOOKUPS_SQL}
SELECT CASE WHEN b.bot_id IS NOT NULL THEN 'R' ELSE u.user_type END AS user_type_created_by,
       d.department AS department_created_by, count(*) AS docs,
       count({_masked_user_sql('h.created_by', 'u', 'b')}) AS named
FROM doc_head h LEFT JOIN bots b ON b.bot_id = h.created_by
LEFT JOIN users u ON u.client = h.client AND u.user_name = h.created_by
LEFT JOIN org o ON o.client = h.client AND o.user_name = h.created_by
LEFT JOIN dept d ON d.client = o.client AND d.address_id = o.address_id AND d.person_id = o.person_id
WHERE h.created_on >= DATE '2024-01-01'
GROUP BY 1, 2
"""


def net_value_by_cost_center(spark: SparkSession, source_dir: str) -> DataFrame:
    """Header value per client, currency and creator cost centre."""
    src = specs.source(spark, source_dir)
    lk = masking.IdentityLookups(user_org=src.user_org, person_dept=src.person_dept)
    heads = masking.enrich_cost_center(src.doc_head.select("client", "currency", "created_by", "net_value"),
                                       "created_by", "client", lk)
    return (heads.groupBy("client", "currency", F.col("cost_center_created_by").alias("cost_center"))
            .agg(F.count(F.lit(1)).alias("docs"), F.sum("net_value").alias("net_value")))


NET_VALUE_BY_COST_CENTER_SQL = f"""
WITH {LOOKUPS_SQL}
SELECT h.client, h.currency, o.cost_center, count(*) AS docs, sum(h.net_value) AS net_value
FROM doc_head h LEFT JOIN org o ON o.client = h.client AND o.user_name = h.created_by
GROUP BY 1, 2, 3
"""


def docs_per_pseudonymous_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Header counts and date range per hashed customer."""
    heads = masking.mask_sha1(specs.source(spark, source_dir).doc_head.select("client", "sold_to", "created_on"),
                              ["sold_to"])
    return (heads.groupBy("client", F.col("sold_to").alias("sold_to_hash"))
            .agg(F.count(F.lit(1)).alias("docs"), F.min("created_on").alias("first_created_on"),
                 F.max("created_on").alias("last_created_on")))


DOCS_PER_PSEUDONYMOUS_CUSTOMER_SQL = """
SELECT client, sha1(sold_to) AS sold_to_hash, count(*) AS docs, min(created_on) AS first_created_on,
       max(created_on) AS last_created_on
FROM doc_head GROUP BY 1, 2
"""


def item_value_by_creator_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item value per client, robot-created ('R') versus other items ('A')."""
    src = specs.source(spark, source_dir)
    lk = masking.IdentityLookups(bots=src.bot_list)
    items = masking.mask_bot_only(src.doc_item.select("client", "created_by", "net_value"), "created_by", lk)
    return (items.groupBy("client", F.col("user_type_created_by").alias("creator_type"))
            .agg(F.count(F.lit(1)).alias("items"), F.sum("net_value").alias("net_value")))


ITEM_VALUE_BY_CREATOR_TYPE_SQL = """
WITH bots AS (SELECT DISTINCT bot_id FROM bot_list)
SELECT i.client, CASE WHEN b.bot_id IS NOT NULL THEN 'R' ELSE 'A' END AS creator_type, count(*) AS items,
       sum(i.net_value) AS net_value
FROM doc_item i LEFT JOIN bots b ON b.bot_id = i.created_by GROUP BY 1, 2
"""


def bot_change_share_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of distinct header changes made by listed robots, per UTC month."""
    src = specs.source(spark, source_dir)
    lk = masking.IdentityLookups(bots=src.bot_list)
    changes = distinct_changes(src.doc_head_hist.select("change_seq", "changed_by", "change_ts"))
    changes = lk.attach_bot(changes, "changed_by")
    return (changes.groupBy(utc_month(F.col("change_ts")).alias("month"))
            .agg(F.count(F.lit(1)).alias("changes"), F.count_if(F.col("__bot_changed_by")).alias("bot_changes"))
            .select("month", "changes", F.col("bot_changes").cast("bigint").alias("bot_changes"),
                    (F.col("bot_changes") / F.col("changes")).cast("double").alias("bot_share")))


BOT_CHANGE_SHARE_BY_MONTH_SQL = """
WITH bots AS (SELECT DISTINCT bot_id FROM bot_list),
c AS (SELECT DISTINCT ON (change_seq) change_seq, changed_by, change_ts FROM doc_head_hist)
SELECT CAST(date_trunc('month', c.change_ts AT TIME ZONE 'UTC') AS DATE) AS month, count(*) AS changes,
       count(b.bot_id) AS bot_changes, count(b.bot_id) / count(*) AS bot_share
FROM c LEFT JOIN bots b ON b.bot_id = c.changed_by GROUP BY 1
"""


def _landed_heads(src) -> DataFrame:
    return specs.with_load_columns(src.doc_head)


def _landed_items(src) -> DataFrame:
    return specs.with_load_columns(src.doc_item)


def redacted_view_head_frame(src, heads: DataFrame | None = None) -> DataFrame:
    """Redacted headers; ``heads`` are the landed headers (default: the snapshot as landed)."""
    heads = _landed_heads(src) if heads is None else heads
    return masking.redacted_view(heads, specs.HEAD_VIEW_COLUMNS, is_delta=True)


def anonymized_view_head_frame(src, heads: DataFrame | None = None) -> DataFrame:
    """Anonymised headers; lookups come from the identity tables of ``src``."""
    heads = _landed_heads(src) if heads is None else heads
    return masking.anonymized_view(heads, specs.HEAD_VIEW_COLUMNS, "client", specs.identity_lookups(src),
                                   is_delta=True)


def redacted_view_item_frame(src, items: DataFrame | None = None) -> DataFrame:
    items = _landed_items(src) if items is None else items
    return masking.redacted_view(items, specs.ITEM_VIEW_COLUMNS, is_delta=True)


def anonymized_view_item_frame(src, items: DataFrame | None = None) -> DataFrame:
    items = _landed_items(src) if items is None else items
    return masking.anonymized_view(items, specs.ITEM_VIEW_COLUMNS, "client",
                                   masking.IdentityLookups(bots=src.bot_list), is_delta=True)


def _stored(spark, source_dir, frame, table) -> DataFrame:
    zone = specs.landing(spark)
    zone.swap_in(frame(specs.source(spark, source_dir)), table, keep_backup=False)
    return zone.table(table)


def redacted_view_head(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed headers with every sensitive column NULL; stored as ``doc_head_pr1_perf``."""
    return _stored(spark, source_dir, redacted_view_head_frame, "doc_head_pr1_perf")


def anonymized_view_head(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed headers masked by policy with user attributes added; stored as ``doc_head_pr1_anon``."""
    return _stored(spark, source_dir, anonymized_view_head_frame, "doc_head_pr1_anon")


def redacted_view_item(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed items with the creator NULL; stored as ``doc_item_pr1_perf``."""
    return _stored(spark, source_dir, redacted_view_item_frame, "doc_item_pr1_perf")


def anonymized_view_item(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed items keeping robot creators only; stored as ``doc_item_pr1_anon``."""
    return _stored(spark, source_dir, anonymized_view_item_frame, "doc_item_pr1_anon")


LOAD_TS_SQL = "TIMESTAMPTZ '2026-10-01 02:00:00+00'"

REDACTED_VIEW_HEAD_SQL = f"""
SELECT client, doc_no, doc_type, sales_org, created_on, net_value, currency, change_ts,
       CAST(NULL AS VARCHAR) AS sold_to, CAST(NULL AS VARCHAR) AS created_by, CAST(NULL AS VARCHAR) AS changed_by,
       CAST(NULL AS VARCHAR) AS header_text, {LOAD_TS_SQL} AS load_ts, CAST(NULL AS VARCHAR) AS dml_flag
FROM doc_head
"""

ANONYMIZED_VIEW_HEAD_SQL = f"""
WITH {LOOKUPS_SQL}
SELECT h.client, h.doc_no, h.doc_type, h.sales_org, h.created_on, h.net_value, h.currency, h.change_ts,
       CAST(NULL AS VARCHAR) AS header_text,
       {_masked_user_sql('h.changed_by', 'uc', 'bc')} AS changed_by,
       {_masked_user_sql('h.created_by', 'ua', 'ba')} AS created_by,
       sha1(h.sold_to) AS sold_to,
       coalesce(uc.tzone, z.tzone) AS timezone_changed_by,
       CASE WHEN bc.bot_id IS NOT NULL THEN 'R' ELSE uc.user_type END AS user_type_changed_by,
       coalesce(ua.tzone, z.tzone) AS timezone_created_by,
       CASE WHEN ba.bot_id IS NOT NULL THEN 'R' ELSE ua.user_type END AS user_type_created_by,
       o.cost_center AS cost_center_created_by, d.department AS department_created_by,
       {LOAD_TS_SQL} AS load_ts, CAST(NULL AS VARCHAR) AS dml_flag
FROM doc_head h
LEFT JOIN bots bc ON bc.bot_id = h.changed_by
LEFT JOIN users uc ON uc.client = h.client AND uc.user_name = h.changed_by
LEFT JOIN bots ba ON ba.bot_id = h.created_by
LEFT JOIN users ua ON ua.client = h.client AND ua.user_name = h.created_by
LEFT JOIN ctz z ON z.client = h.client
LEFT JOIN org o ON o.client = h.client AND o.user_name = h.created_by
LEFT JOIN dept d ON d.client = o.client AND d.address_id = o.address_id AND d.person_id = o.person_id
"""

REDACTED_VIEW_ITEM_SQL = f"""
SELECT client, doc_no, item_no, material, item_text, quantity, unit, net_value, plant, reject_reason, created_on,
       change_ts, CAST(NULL AS VARCHAR) AS created_by, {LOAD_TS_SQL} AS load_ts, CAST(NULL AS VARCHAR) AS dml_flag
FROM doc_item
"""

ANONYMIZED_VIEW_ITEM_SQL = f"""
WITH bots AS (SELECT DISTINCT bot_id FROM bot_list)
SELECT i.client, i.doc_no, i.item_no, i.material, i.item_text, i.quantity, i.unit, i.net_value, i.plant,
       i.reject_reason, i.created_on, i.change_ts,
       CASE WHEN b.bot_id IS NOT NULL THEN i.created_by END AS created_by,
       CASE WHEN b.bot_id IS NOT NULL THEN 'R' ELSE 'A' END AS user_type_created_by,
       {LOAD_TS_SQL} AS load_ts, CAST(NULL AS VARCHAR) AS dml_flag
FROM doc_item i LEFT JOIN bots b ON b.bot_id = i.created_by
"""


SMALLEST_SAFE_GROUP = 5


def small_group_disclosure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attribute combinations of the anonymised headers that fewer than five hidden creators share.

    Such a row could single out a person although the name is masked.
    """
    src = specs.source(spark, source_dir)
    lk = specs.identity_lookups(src)
    # One row per creator before any lookup, so a creator of very many headers costs no more than another.
    creators = (src.doc_head.where(F.trim("created_by") != "").groupBy("client", "created_by")
                .agg(F.count(F.lit(1)).alias("docs")))
    known = lk.attach_org(lk.attach_client_zone(lk.attach_user(lk.attach_bot(creators, "created_by"), "created_by", "client"),
                                                "client"), "created_by", "client")
    hidden = known.where(masking.masked_user_expr("created_by").isNull())
    return (hidden.groupBy("client", F.col("__utype_created_by").alias("user_type"),
                           masking.user_timezone_expr("created_by").alias("timezone"),
                           F.col("__cc_created_by").alias("cost_center"), F.col("__dept_created_by").alias("department"))
            .agg(F.count(F.lit(1)).alias("persons"), F.sum("docs").alias("docs")).where(F.col("persons") < SMALLEST_SAFE_GROUP))


SMALL_GROUP_DISCLOSURE_SQL = f"""
WITH {LOOKUPS_SQL}
SELECT h.client, u.user_type, coalesce(u.tzone, z.tzone) AS timezone, o.cost_center, d.department,
       count(DISTINCT h.created_by) AS persons, count(*) AS docs
FROM doc_head h LEFT JOIN users u ON u.client = h.client AND u.user_name = h.created_by
LEFT JOIN ctz z ON z.client = h.client
LEFT JOIN org o ON o.client = h.client AND o.user_name = h.created_by
LEFT JOIN dept d ON d.client = o.client AND d.address_id = o.address_id AND d.person_id = o.person_id
WHERE trim(h.created_by, ' ') <> '' AND h.created_by NOT IN (SELECT bot_id FROM bots)
  AND (u.user_type IS NULL OR u.user_type IN ('A', ' '))
GROUP BY ALL HAVING count(DISTINCT h.created_by) < {SMALLEST_SAFE_GROUP}
"""
