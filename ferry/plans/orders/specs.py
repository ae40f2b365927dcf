"""Specs and parameters of the order tables of source system PR1.

Order headers (``doc_head``, change log ``doc_head_hist``) and order items
(``doc_item``), with their keys, masking policies, load filters and
retention rules.  The jobs in this package bind the generic operators to
these values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ferry.functions import utc_literal
from ferry.operators.masking import IdentityLookups
from ferry.operators.retention import window_start
from ferry.operators.timezones import ZoneRules
from ferry.sinks import LandingZone
from ferry.sources import SourceFolder
from ferry.spec import (
    POLICY_BOT_ONLY, POLICY_HASH, POLICY_NULL, POLICY_TEXT_CLEAR, POLICY_USER, POLICY_USER_ORG, ColumnSpec,
    ParentRule, PurgeRules, TableSpec,
)

SYSTEM = "PR1"
SOURCE = "PR1"
LANDING_DATABASE = "pr1"
CONSUMER = "sales_analytics"

# Load time stamped on every landed row of a run (UTC).
LOAD_TIME = dt.datetime(2026, 10, 1, 2, 0, 0, tzinfo=dt.timezone.utc)
AS_OF = dt.date(2026, 10, 1)

# Retention horizons in months, and the header time rule derived from the 25-month one.
HORIZON_SHORT, HORIZON_MID, HORIZON_LONG = 13, 25, 31
PURGE_BEFORE = window_start(AS_OF, HORIZON_MID)

HEADER_KEYS = ["client", "doc_no"]
ITEM_KEYS = ["client", "doc_no", "item_no"]

HEAD_LOAD_TIME_FILTER = "created_on >= DATE '2024-01-01'"
HEAD_LOAD_OTHER_FILTER = "doc_type <> 'ZQT'"


def _cols(*specs) -> tuple[ColumnSpec, ...]:
    return tuple(ColumnSpec(n, i + 1, **kw) for i, (n, kw) in enumerate(specs))


HEAD = TableSpec(
    name="doc_head", system=SYSTEM,
    columns=_cols(
        ("client", dict(is_key=True)), ("doc_no", dict(is_key=True)), ("doc_type", {}), ("sales_org", {}),
        ("sold_to", dict(policy=POLICY_HASH)), ("created_by", dict(policy=POLICY_USER_ORG)),
        ("created_on", {}), ("changed_by", dict(policy=POLICY_USER)), ("net_value", {}), ("currency", {}),
        ("header_text", dict(required=False, policy=POLICY_NULL)), ("change_ts", {}),
    ),
    time_filter=HEAD_LOAD_TIME_FILTER,
    other_filter=HEAD_LOAD_OTHER_FILTER,
    purge=PurgeRules(time_predicate=f"created_on < DATE '{PURGE_BEFORE.isoformat()}'",
                     general_predicates=("doc_type = 'ZQT'",)),
)

# The views of landed headers show every column of the snapshot, header text
# included (masked to NULL), so the view spec marks every column required.
HEAD_VIEW_COLUMNS = tuple(ColumnSpec(c.name, c.position, c.is_key, True, c.policy) for c in HEAD.columns)

ITEM = TableSpec(
    name="doc_item", system=SYSTEM,
    columns=_cols(
        ("client", dict(is_key=True)), ("doc_no", dict(is_key=True)), ("item_no", dict(is_key=True)),
        ("material", {}), ("item_text", dict(required=False, policy=POLICY_TEXT_CLEAR)), ("quantity", {}),
        ("unit", {}), ("net_value", {}), ("plant", {}), ("reject_reason", {}),
        ("created_by", dict(policy=POLICY_BOT_ONLY)), ("created_on", {}), ("change_ts", {}),
    ),
    parent=ParentRule("doc_head", "c.client = p.client AND c.doc_no = p.doc_no",
                      f"p.{HEAD_LOAD_TIME_FILTER} AND p.{HEAD_LOAD_OTHER_FILTER}", keys=("client", "doc_no")),
    purge=PurgeRules(parent=ParentRule("doc_head", "c.client = p.client AND c.doc_no = p.doc_no",
                                       f"p.created_on < DATE '{PURGE_BEFORE.isoformat()}'",
                                       keys=("client", "doc_no"))),
)
ITEM_VIEW_COLUMNS = tuple(ColumnSpec(c.name, c.position, c.is_key, True, c.policy) for c in ITEM.columns)

PERSON_DEPT = TableSpec(
    name="person_dept", system=SYSTEM, identity=True, delta_enabled=False,
    columns=_cols(("client", dict(is_key=True)), ("address_id", dict(is_key=True)), ("person_id", dict(is_key=True)),
                  ("nation", dict(is_key=True)), ("department", {})),
    other_filter="nation <> 'I'",
    purge=PurgeRules(general_predicates=("nation = 'I'",)),
)

IDENTITY_TABLES = ("sys_users", "user_org", "person_dept", "bot_list")


def load_ts():
    return utc_literal(LOAD_TIME)


def source(spark: SparkSession, source_dir: str) -> SourceFolder:
    return SourceFolder(spark, source_dir)


def landing(spark: SparkSession) -> LandingZone:
    return LandingZone.for_session(spark, LANDING_DATABASE)


def identity_lookups(src: SourceFolder, with_org: bool = True) -> IdentityLookups:
    return IdentityLookups(
        source=SOURCE, users=src.sys_users, bots=src.bot_list, client_tz=src.client_tz,
        user_org=src.user_org if with_org else None, person_dept=src.person_dept if with_org else None)


def zone_rules(src: SourceFolder) -> ZoneRules:
    return ZoneRules(src.tz_zone, src.tz_offset, src.tz_dst, src.tz_dst_period)


def with_load_columns(df: DataFrame, flag: bool = True) -> DataFrame:
    """A snapshot as landed: ``load_ts`` of this run, and a NULL change flag."""
    from pyspark.sql import functions as F
    out = df.withColumn("load_ts", load_ts())
    if flag:
        out = out.withColumn("dml_flag", F.lit(None).cast("string"))
    return out
