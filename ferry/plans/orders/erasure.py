"""Erasure of persons who have been inactive beyond the retention horizon."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.functions import utc_literal
from ferry.operators import masking
from ferry.plans import erasure
from ferry.plans.orders import specs
from ferry.sinks import LandingZone, VersionedCopy

DATABASE = "pr1_erasure"
TABLES = ("doc_head", "doc_head_hist", "doc_item", "sys_users", "user_org", "person_dept")
LANDED = {t: f"{t}_pr1" for t in TABLES}
NAMING = {LANDED["doc_head"]: ["created_by", "changed_by"], LANDED["doc_head_hist"]: ["created_by", "changed_by"], LANDED["doc_item"]: ["created_by"]}
COPY = "doc_head_pr1_anon"


def inactive_persons(users: DataFrame, bots: DataFrame, before: dt.date = specs.PURGE_BEFORE) -> DataFrame:
    """client and user_name of persons whose last logon was before ``before`` (UTC); without a logon time a person stays."""
    moment = dt.datetime(before.year, before.month, before.day)
    persons = users.where((F.col("source") == specs.SOURCE) & (F.col("user_type").isNull() | F.col("user_type").isin(*masking.PERSON_USER_TYPES))
                          & (F.col("last_logon") < utc_literal(moment)))
    return persons.select("client", "user_name").join(bots.select(F.col("bot_id").alias("user_name")), "user_name", "left_anti").distinct()


def anonymized(zone: LandingZone, src, table) -> DataFrame:
    """The anonymised headers, from the tables that ``table`` gives."""
    lookups = masking.IdentityLookups(source=specs.SOURCE, users=table(LANDED["sys_users"]), bots=src.bot_list, client_tz=src.client_tz,
                                      user_org=table(LANDED["user_org"]), person_dept=table(LANDED["person_dept"]))
    return masking.anonymized_view(table(LANDED["doc_head"]), specs.HEAD_VIEW_COLUMNS, "client", lookups, is_delta=True)


def erase_inactive(zone: LandingZone, src) -> DataFrame:
    """Erase them from the landed tables in ``zone`` and from the anonymised headers."""
    gone = lambda: inactive_persons(zone.table(LANDED["sys_users"]), src.bot_list)
    tables = erasure.PersonTables(NAMING, [LANDED["sys_users"]], LANDED["user_org"], LANDED["person_dept"], names={v: k for k, v in LANDED.items()})
    return erasure.erase(zone, tables, gone, "erasure_report", {COPY: lambda: anonymized(zone, src, zone.staged)})


def erase_inactive_persons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows changed and deleted per table and client."""
    src, zone = specs.source(spark, source_dir), LandingZone.for_session(spark, DATABASE)
    for name, landed in LANDED.items():
        zone.swap_in(src.table(name), landed)
    VersionedCopy(zone, COPY).replace(anonymized(zone, src, zone.table))
    return erase_inactive(zone, src)


ERASE_INACTIVE_PERSONS_SQL = """
WITH gone AS (SELECT DISTINCT client, user_name FROM sys_users
              WHERE source = 'PR1' AND coalesce(user_type, ' ') IN ('A', ' ') AND last_logon < TIMESTAMPTZ '2024-09-01 00:00:00+00'
                AND user_name NOT IN (SELECT bot_id FROM bot_list)),
named AS (SELECT 'doc_head' AS table_name, client, created_by, changed_by FROM doc_head
          UNION ALL SELECT 'doc_head_hist', client, created_by, changed_by FROM doc_head_hist
          UNION ALL SELECT 'doc_item', client, created_by, NULL FROM doc_item),
org AS (SELECT o.*, g.user_name IS NOT NULL AS goes FROM user_org o LEFT JOIN gone g USING (client, user_name)),
people AS (SELECT client, address_id, person_id FROM org GROUP BY ALL HAVING bool_and(goes))
SELECT n.table_name, n.client, count(*) AS rows_changed, 0 AS rows_deleted FROM named n
LEFT JOIN gone a ON a.client = n.client AND a.user_name = n.created_by LEFT JOIN gone b ON b.client = n.client AND b.user_name = n.changed_by
WHERE a.client IS NOT NULL OR b.client IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'sys_users', client, 0, count(*) FROM sys_users SEMI JOIN gone USING (client, user_name) GROUP BY ALL
UNION ALL SELECT 'user_org', client, 0, count(*) FROM org WHERE goes GROUP BY ALL
UNION ALL SELECT 'person_dept', client, 0, count(*) FROM person_dept SEMI JOIN people USING (client, address_id, person_id) GROUP BY ALL
"""
