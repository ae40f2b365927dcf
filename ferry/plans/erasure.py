"""Erasing persons from every replicated table.

All tables are rewritten without the persons and replaced together (``LandingZone.replace_together``), with the governed
copies made from them.  So no list of names is kept: a stop before all tables are staged changes nothing, and
after it the next write, or a rerun, finishes the same erasure everywhere.  Backups go, as they hold the names.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.functions import is_true
from ferry.sinks import LandingZone

CHANGED, DELETED = "__changed", "__deleted"


@dataclass(frozen=True)
class PersonTables:
    """Landed tables by the part persons play in them; every table has a client column."""

    # Columns that name users; the names become NULL.
    naming: dict[str, Sequence[str]]
    # Tables with a row for each user, by user_name; the rows go.
    users: Sequence[str]
    organisation: str
    # Address data of the persons behind users; rows go unless a remaining user has the same person.
    persons: str
    person_keys: Sequence[str] = ("client", "address_id", "person_id")
    names: dict[str, str] = field(default_factory=dict)


def without_names(df: DataFrame, columns: Sequence[str], gone: DataFrame) -> DataFrame:
    """``df`` with the names of ``gone`` (client, user_name) replaced by NULL, and whether a row changed."""
    marks = []
    for c in columns:
        mark = f"__gone_{c}"
        marks.append(mark)
        df = df.join(gone.select("client", F.col("user_name").alias(c), F.lit(True).alias(mark)), ["client", c], "left")
    return df.withColumns({c: F.when(F.col(m).isNull(), F.col(c)) for c, m in zip(columns, marks)} | {CHANGED: F.coalesce(*marks, F.lit(False))}).drop(*marks)


def marked_rows(df: DataFrame, gone: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``df`` and whether a row's keys are in ``gone``, which has each once."""
    return df.join(gone.select(*keys, F.lit(True).alias(DELETED)), list(keys), "left").withColumn(DELETED, is_true(F.col(DELETED)))


def erase(zone: LandingZone, tables: PersonTables, find: Callable[[], DataFrame], report: str,
          copies: dict[str, Callable[[], DataFrame]] | None = None) -> DataFrame:
    """Erase the users that ``find`` gives (client, user_name) from all tables; ``copies`` are made anew from what is staged.

    Returns, and keeps as ``report``, the rows changed and deleted per table and client; it names nobody.
    """
    zone.finish_together()
    gone = find().distinct()
    work = {t: without_names(zone.table(t), columns, gone) for t, columns in tables.naming.items()}
    work |= {t: marked_rows(zone.table(t), gone, ["client", "user_name"]) for t in (*tables.users, tables.organisation)}
    people, keys = work[tables.organisation], list(tables.person_keys)
    left = people.where(~F.col(DELETED)).select(*keys)
    orphaned = people.where(DELETED).select(*keys).distinct().join(left, keys, "left_anti")
    work[tables.persons] = marked_rows(zone.table(tables.persons), orphaned, keys)
    count = lambda df, c: F.count_if(c) if c in df.columns else F.count_if(F.lit(False))
    counts = [df.groupBy("client").agg(count(df, CHANGED).alias("rows_changed"), count(df, DELETED).alias("rows_deleted"))
              .select(F.lit(tables.names.get(t, t)).alias("table_name"), "client", "rows_changed", "rows_deleted") for t, df in work.items()]
    kept = {t: (df.where(~F.col(DELETED)) if DELETED in df.columns else df).select(*zone.table(t).columns) for t, df in work.items()}
    zone.replace_together(kept | {report: reduce(DataFrame.unionByName, counts).where("rows_changed + rows_deleted > 0")}, copies)
    return zone.table(report)
