"""Retention purges, their dry-run counts, and rolling retention windows.

A purge removes only rows whose delete predicate is TRUE; rows where it is
NULL survive, as with SQL ``DELETE``.  Operators return the surviving rows;
``ferry.plans.retention`` writes them back through staged swaps.

Parent rules are anti joins (``left_anti``) against the parent rows that meet
the predicate.  The parent side is filtered and reduced to distinct keys
first; it is broadcast under a proven bound, otherwise joined with salted keys
so the many children of one hot parent are spread over several tasks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferry.functions import is_true, not_true
from ferry.operators.extract import join_parents
from ferry.operators.lookups import lookup_join


def _as_column(predicate: str | Column) -> Column:
    return F.expr(predicate) if isinstance(predicate, str) else predicate


def _parent_matches(parent: DataFrame, on: Sequence[str] | Column, predicate: str | Column | None) -> DataFrame:
    p = parent.alias("p")
    if predicate is not None:
        p = p.filter(_as_column(predicate))
    if isinstance(on, Column):
        return p
    return p.select(*on)


def purge_by_parent(child: DataFrame, parent: DataFrame, on: Sequence[str] | Column,
                    predicate: str | Column | None, within: tuple[str, str, str] | None = None) -> DataFrame:
    """Delete a child row when a parent row matching ``on`` meets ``predicate``.

    With a condition, ``within`` can name a time column of the child and the two of the parent that it has to lie between.

    ``on`` is a list of shared key columns or a condition over ``c.``/``p.``.
    Orphans survive; a child with several matching parents is deleted once.
    """
    matches = _parent_matches(parent, on, predicate)
    if isinstance(on, Column):
        return join_parents(child, matches, on, within, "left_anti")
    return lookup_join(child, matches, list(on), "left_anti")


def purge_by_time(df: DataFrame, predicate: str | Column) -> DataFrame:
    """Delete rows meeting the delete-time predicate (written on its own, not
    derived from the load filter)."""
    return df.filter(not_true(_as_column(predicate)))


@dataclass(frozen=True)
class Missing:
    """Delete rows that have no row in ``other`` with equal ``on`` columns."""

    other: DataFrame
    on: tuple[str, ...]


@dataclass(frozen=True)
class Present:
    """Delete rows that have a row in ``other`` with equal ``on`` columns meeting ``predicate``."""

    other: DataFrame
    on: tuple[str, ...]
    predicate: str | Column | None = None


Rule = str | Column | Missing | Present


def purge_by_filter(df: DataFrame, predicates: Sequence[Rule]) -> DataFrame:
    """Delete rows by an ordered list of rules; a row goes when any is TRUE.

    Rules are predicates (text or Column) or subquery rules ``Missing`` /
    ``Present``, which become semi and anti joins.
    """
    for p in predicates:
        if isinstance(p, Missing):
            keys = list(p.on)
            df = lookup_join(df, p.other.select(*keys), keys, "left_semi")
        elif isinstance(p, Present):
            df = purge_by_parent(df, p.other, list(p.on), p.predicate)
        else:
            df = purge_by_time(df, p)
    return df


def deleted_flag(rule: Rule) -> Column:
    """For a row-level rule: TRUE where the rule deletes the row."""
    if isinstance(rule, (Missing, Present)):
        raise TypeError("join rules have no row-level flag; use purge_count")
    return is_true(_as_column(rule))


def purge_count(df: DataFrame, rules: dict[str, Rule]) -> DataFrame:
    """Dry run: rows each rule would delete, every count against the untouched
    table, so a row meeting two rules counts under both.

    Row-level rules are counted in one aggregation pass; join rules by a semi
    join and a count.  Returns ``rule, deleted_rows``.
    """
    spark = df.sparkSession
    row_rules = {k: v for k, v in rules.items() if not isinstance(v, (Missing, Present))}
    parts = []
    if row_rules:
        agg = df.agg(*[F.count_if(deleted_flag(r)).alias(f"r{i}") for i, r in enumerate(row_rules.values())])
        pairs = [F.struct(F.lit(name).alias("rule"), F.col(f"r{i}").cast("bigint").alias("deleted_rows"))
                 for i, name in enumerate(row_rules)]
        parts.append(agg.select(F.explode(F.array(*pairs)).alias("x")).select("x.*"))
    for name, r in rules.items():
        if isinstance(r, Present):
            matched = lookup_join(df, _parent_matches(r.other, list(r.on), r.predicate), list(r.on), "left_semi")
        elif isinstance(r, Missing):
            keys = list(r.on)
            matched = lookup_join(df, r.other.select(*keys), keys, "left_anti")
        else:
            continue
        parts.append(matched.agg(F.count(F.lit(1)).cast("bigint").alias("deleted_rows"))
                     .select(F.lit(name).alias("rule"), "deleted_rows"))
    if not parts:
        return spark.createDataFrame([], "rule string, deleted_rows bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def window_start(as_of: dt.date, months: int) -> dt.date:
    """First day of the month ``months`` before the month of ``as_of``."""
    idx = as_of.year * 12 + (as_of.month - 1) - months
    return dt.date(idx // 12, idx % 12 + 1, 1)


def retention_window(df: DataFrame, col: str, as_of: dt.date, months: int, form: str = "start_date") -> DataFrame:
    """Keep rows inside a rolling window of ``months`` back from ``as_of``.

    ``form`` is how the window is stated: ``start_date`` keeps ``col >= start``;
    ``start_year`` keeps ``year(col) >= year(start)``; ``years`` keeps rows
    whose year is in the list from the start year to the as-of year.  The
    bounds are date literals on the bare column (a year test is written as a
    date range), so Parquet min/max statistics can skip row groups.
    """
    start = window_start(as_of, months)
    c = F.col(col)
    if form == "start_date":
        return df.filter(c >= F.lit(start))
    if form == "start_year":
        return df.filter(c >= F.lit(dt.date(start.year, 1, 1)))
    if form == "years":
        years = list(range(start.year, as_of.year + 1))
        return df.filter((c >= F.lit(dt.date(years[0], 1, 1))) & (c < F.lit(dt.date(years[-1] + 1, 1, 1))))
    raise ValueError(f"unknown window form {form!r}")
