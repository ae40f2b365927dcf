"""Purges driven by the rules that each table's spec carries.

A rule has a load side, which keeps rows out, and a delete side, which removes those that were
landed earlier.  It only applies when both are configured; half-configured rules are logged and skipped.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.plans.loads import purge_tables
from ferry.sinks import LandingZone
from ferry.spec import ParentRule, PurgeRules, TableSpec

log = logging.getLogger(__name__)

RULE = "__rule"
RECORD_SCHEMA = "table_name string, row_key string, rule string"
# Keys of all rows that purges deleted from tables with children.
GONE = "purged_parents"
GONE_SCHEMA = "table_name string, key_values array<string>"


def own_rules(spec: TableSpec) -> tuple[list[str], list[str]]:
    """The rules of a table that apply, in the order parent, time, general, and those configured by half."""
    purge = spec.purge or PurgeRules()
    sides = {"parent": (spec.parent, purge.parent), "time": (spec.time_filter, purge.time_predicate),
             "general": (spec.other_filter, purge.general_predicates)}
    return [r for r, s in sides.items() if all(s)], [r for r, s in sides.items() if any(s) and not all(s)]


def expired(rule: ParentRule, parent: DataFrame, gone: DataFrame) -> DataFrame:
    """Keys of the parents that ``rule`` deletes children of: those that meet its filter, and those that earlier
    purges deleted and no load has brought back.  Without these, children that a later reload brings back would stay for good."""
    known = gone.select(*[F.col("key_values")[i].cast(parent.schema[k].dataType).alias(k) for i, k in enumerate(rule.keys)])
    met = parent.alias("p").where(rule.parent_filter or "true").select(*rule.keys)
    return met.unionByName(known.join(parent, list(rule.keys), "left_anti")).distinct()


def marked(df: DataFrame, spec: TableSpec, parents: dict[str, DataFrame], gone: DataFrame) -> DataFrame:
    """``df`` with the first own rule that deletes each row, NULL for rows that stay."""
    applied, _ = own_rules(spec)
    columns, deletes = df.columns, {}
    if "parent" in applied:
        rule = spec.purge.parent
        keys = expired(rule, parents[rule.parent], gone.where(F.col("table_name") == rule.parent))
        df = df.join(keys.withColumn("__parent", F.lit(True)), list(rule.keys), "left")
        deletes["parent"] = F.col("__parent")
    if "time" in applied:
        deletes["time"] = F.expr(spec.purge.time_predicate)
    if "general" in applied:
        deletes["general"] = reduce(lambda a, b: a | b, map(F.expr, spec.purge.general_predicates))
    names = [F.when(condition, F.lit(name)) for name, condition in deletes.items()]
    return df.select(*columns, F.coalesce(*names, F.lit(None).cast("string")).alias(RULE))


def purge(zone: LandingZone, specs: Sequence[TableSpec], record: str,
          copies: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]] | None = None) -> DataFrame:
    """Purge the landed table of every spec by its own rules and refresh its governed ``copies``.

    The table ``record`` lists each deleted row once with the first rule that deleted it.  Give every run a
    record of its own: started again after a stop with the same name, it deletes and lists the same rows.
    Parent rules need ``keys``, the whole key of the parent, and see the parents as they were before the run.
    """
    for spec in specs:
        for rule in own_rules(spec)[1]:
            log.warning("%s: rule %s is configured by half and skipped", spec.landed_name, rule)

    earlier = lambda table, schema: zone.table(table) if zone.exists(table) else zone.spark.createDataFrame([], schema)
    parents = {s.purge.parent.parent for s in specs if s.purge and s.purge.parent}

    def survivors() -> dict[str, DataFrame]:
        landed = {s.name: zone.table(s.landed_name) for s in specs}
        gone = earlier(GONE, GONE_SCHEMA)
        rows = [(s, marked(landed[s.name], s, landed, gone)) for s in specs]
        name = lambda s: F.lit(s.name).alias("table_name")
        deleted = [(s, df.where(F.col(RULE).isNotNull())) for s, df in rows]
        listed = [df.select(name(s), F.concat_ws("/", *s.keys).alias("row_key"), F.col(RULE).alias("rule")) for s, df in deleted]
        keys = [df.select(name(s), F.array(*[F.col(k).cast("string") for k in s.keys]).alias("key_values")) for s, df in deleted if s.name in parents]
        return ({s.landed_name: df.where(F.col(RULE).isNull()).drop(RULE) for s, df in rows}
                | {record: reduce(DataFrame.unionByName, listed, earlier(record, RECORD_SCHEMA)).distinct(),
                   GONE: reduce(DataFrame.unionByName, keys, gone).distinct()})

    purge_tables(zone, [*(s.landed_name for s in specs), record, GONE], survivors, copies)
    return zone.table(record)
