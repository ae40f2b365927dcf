"""Extraction operators: column trim, filters, parent semi-join, row cap.

These shape what a full load copies from a snapshot source.  All of them are
lazy; when the source is a Parquet scan the filters show up as
``PushedFilters`` and the trim as a narrowed ``ReadSchema``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferry.operators.intervals import BIN, in_bins
from ferry.spec import ColumnSpec


def _as_column(predicate: str | Column) -> Column:
    return F.expr(predicate) if isinstance(predicate, str) else predicate


def kept_columns(columns: Sequence[ColumnSpec], extra: Iterable[str] = ()) -> list[str]:
    """Column trim rule: with no column flagged not-required every column stays;
    otherwise required columns plus every key column (even a flagged one),
    in catalogue order, followed by ``extra`` columns."""
    ordered = sorted(columns, key=lambda c: c.position)
    if all(c.required for c in ordered):
        names = [c.name for c in ordered]
    else:
        names = [c.name for c in ordered if c.required or c.is_key]
    return names + [e for e in extra if e not in names]


def extract_columns(df: DataFrame, columns: Sequence[ColumnSpec], extra: Iterable[str] = ()) -> DataFrame:
    """Keep the columns of ``kept_columns``.  Change reads pass ``extra=['dml_flag']``."""
    present = set(df.columns)
    return df.select(*[c for c in kept_columns(columns, extra) if c in present])


def extract_filter(df: DataFrame, time_filter: str | Column | None = None,
                   other_filter: str | Column | None = None) -> DataFrame:
    """Keep rows where both filters are TRUE (a NULL result drops the row).

    Each filter is applied on its own, so an ``OR`` inside one never escapes
    the other.  With one filter only it applies; with none every row stays.
    A filter keeps exactly the rows where it is TRUE, and plain comparisons
    are pushed into the Parquet scan.
    """
    for f in (time_filter, other_filter):
        if f is not None:
            df = df.filter(_as_column(f))
    return df


def extract_by_parent(child: DataFrame, parent: DataFrame, condition: str | Column,
                      parent_filter: str | Column | None = None, within: tuple[str, str, str] | None = None) -> DataFrame:
    """Child rows with at least one parent meeting ``condition`` and ``parent_filter``.

    ``within`` names a time column of the child and the two of the parent that it has to lie between (both ends included);
    stated here instead of in the condition, only rows near each other are compared.

    Child columns are qualified ``c.``, parent ones ``p.``.  A semi join: each
    child row appears once however many parents match, and no parent column
    is emitted.  Spark joins by the equalities of the condition.
    """
    p = parent.alias("p")
    if parent_filter is not None:
        p = p.filter(_as_column(parent_filter))
    return join_parents(child, p, _as_column(condition), within, "left_semi")


def join_parents(child: DataFrame, parent: DataFrame, condition: Column, within: tuple[str, str, str] | None, how: str) -> DataFrame:
    """Semi or anti join of ``child`` (``c.``) with the parents (``p.``) that meet the condition."""
    columns = child.columns
    if within:
        at, start, end = within
        child, parent = in_bins(child, at, parent, start, end)
        condition = condition & F.expr(f"c.`{BIN}` = p.`{BIN}` AND c.`{at}` BETWEEN p.`{start}` AND p.`{end}`")
    return child.alias("c").join(parent.alias("p"), condition, how).select(*[F.col(f"c.`{n}`").alias(n) for n in columns])


def extract_limit(df: DataFrame, n: int, order_by: Sequence[str] | None = None) -> DataFrame:
    """Cap at ``n`` rows; 0 means no cap.  With ``order_by`` the same rows come
    back on every run (a top-n, planned as a map-side ``TakeOrderedAndProject``)."""
    if not n:
        return df
    if order_by:
        df = df.orderBy(*[F.col(c).asc() for c in order_by])
    return df.limit(n)


def stamp_load_ts(df: DataFrame, load_ts: Column, name: str = "load_ts") -> DataFrame:
    """Append (or overwrite) the load timestamp column."""
    if name in df.columns:
        df = df.drop(name)
    return df.withColumn(name, load_ts)


def add_change_flag(df: DataFrame, name: str = "dml_flag") -> DataFrame:
    """Add a nullable string ``dml_flag`` reading NULL, unless it is already there."""
    if name in df.columns:
        return df
    return df.withColumn(name, F.lit(None).cast("string"))
