"""The landed order and person tables purged by their own rules, with a record of what was deleted."""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ferry.plans import own_rules
from ferry.plans.orders import governance, specs
from ferry.sinks import LandingZone
from ferry.spec import PurgeRules

# This purge keeps its tables apart from those that the load and delta jobs maintain, and those of each source folder
# apart too: the parents purged from one say nothing about the children of another.
DATABASE = "pr1_retention"

# Headers have no general delete side and items no load side for their time rule, so both rules are skipped.
HEAD = replace(specs.HEAD, purge=PurgeRules(time_predicate=specs.HEAD.purge.time_predicate))
ITEM = replace(specs.ITEM, other_filter="reject_reason IS NULL OR reject_reason <> '02'",
               purge=replace(specs.ITEM.purge, time_predicate="created_on < DATE '2025-01-01'", general_predicates=("reject_reason = '02'",)))
TABLES = (HEAD, ITEM, specs.PERSON_DEPT)


def landing_zone(spark: SparkSession, source_dir: str) -> LandingZone:
    """Where the tables purged from this source folder are landed."""
    digest = hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:10]
    return LandingZone.for_session(spark, f"{DATABASE}_{digest}")


def purge_by_own_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every row that the configured rules delete from the landed headers, items and person departments."""
    src, zone = specs.source(spark, source_dir), landing_zone(spark, source_dir)
    for spec in TABLES:
        zone.swap_in(specs.with_load_columns(src.table(spec.name), flag=spec.delta_enabled), spec.landed_name)
    head, item = HEAD.landed_name, ITEM.landed_name
    copies = {f"{head}_perf": (head, partial(governance.redacted_view_head_frame, src)),
              f"{head}_anon": (head, partial(governance.anonymized_view_head_frame, src)),
              f"{item}_perf": (item, partial(governance.redacted_view_item_frame, src)),
              f"{item}_anon": (item, partial(governance.anonymized_view_item_frame, src))}
    return own_rules.purge(zone, TABLES, f"purged_rows_{uuid.uuid4().hex}", copies)


PURGE_BY_OWN_RULES_SQL = """
SELECT 'doc_head' AS table_name, client || '/' || doc_no AS row_key, 'time' AS rule FROM doc_head WHERE created_on < DATE '2024-09-01'
UNION
SELECT 'doc_item', client || '/' || doc_no || '/' || item_no, CASE WHEN expired THEN 'parent' ELSE 'general' END
FROM (SELECT *, EXISTS (SELECT 1 FROM doc_head p WHERE p.client = c.client AND p.doc_no = c.doc_no
                        AND p.created_on < DATE '2024-09-01') AS expired FROM doc_item c)
WHERE expired OR reject_reason = '02'
UNION
SELECT 'person_dept', client || '/' || address_id || '/' || person_id || '/' || nation, 'general' FROM person_dept WHERE nation = 'I'
"""
