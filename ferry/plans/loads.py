"""Load, delta and purge jobs over any ``TableSpec``, writing through swaps.

A job composes lazy operators into one plan and writes it once; the written
table is the lineage cut between steps.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferry.operators import cdc, extract
from ferry.sinks import LandingZone
from ferry.spec import TableSpec


def land(zone: LandingZone, df: DataFrame, spec: TableSpec, table: str | None = None,
         keep_backup: bool = True) -> str:
    """Swap ``df`` in as the landed table of ``spec`` and record its newest change time (one aggregation over the change
    time column of the written table), so delta runs need not compute it."""
    name = table or spec.landed_name
    zone.finish_together()
    zone.swap_in(df, name, keep_backup)
    if spec.change_ts in df.columns:
        zone.record_high_water_mark(name, spec.change_ts,
                                    cdc.read_bound_micros(zone.table(name), spec.change_ts, dt.timedelta(0)))
    return name


def full_load_frame(source: DataFrame, spec: TableSpec, load_ts: Column, parent: DataFrame | None = None,
                    limit: int = 0) -> DataFrame:
    """The rows a full load lands: both filters, the parent semi-join, the
    column trim, an optional repeatable cap, and the load timestamp."""
    df = extract.extract_filter(source, spec.time_filter, spec.other_filter)
    if spec.parent is not None:
        if parent is None:
            raise ValueError(f"{spec.name} needs its parent table {spec.parent.parent}")
        df = extract.extract_by_parent(df, parent, spec.parent.condition, spec.parent.parent_filter, spec.parent.within)
    df = extract.extract_columns(df, spec.columns)
    df = extract.extract_limit(df, limit, spec.keys)
    return extract.stamp_load_ts(df, load_ts)


def full_load(zone: LandingZone, source: DataFrame, spec: TableSpec, load_ts: Column,
              parent: DataFrame | None = None, limit: int = 0) -> str:
    """Replace the landed table with a fresh full load; returns its name."""
    return land(zone, full_load_frame(source, spec, load_ts, parent, limit), spec)


def add_change_flag(zone: LandingZone, table: str, flag_col: str = "dml_flag") -> bool:
    """Give a landed table a nullable change-flag column when it lacks one."""
    return zone.add_column_if_missing(table, flag_col, "STRING")


def reload_extension(zone: LandingZone, source: DataFrame, spec: TableSpec, load_ts: Column,
                     parent: DataFrame | None = None) -> str:
    """Full reload through staging and swap, then the change-flag column."""
    name = full_load(zone, source, spec, load_ts, parent)
    add_change_flag(zone, name)
    return name


def delta_load(zone: LandingZone, changes: DataFrame, spec: TableSpec,
               lookback: dt.timedelta = cdc.DEFAULT_LOOKBACK, load_ts: Column | None = None,
               delete_flags: Sequence[str] = ()) -> str:
    """Merge the changes inside the look-back window into the landed table.

    The window starts ``lookback`` before the newest stored change, taken from
    the table's recorded high-water mark (or, when none is recorded, from one
    aggregation over the table).  The result replaces the table through a
    staged swap, which keeps the previous table as backup.  The mark then advances to the newest change of the
    window (with delete flags it may stay above a removed row: an upper bound
    of what was read).  Delta loads apply no load filter and no parent rule,
    so out-of-scope rows may come back; the purge removes them.
    """
    name = spec.landed_name
    ts = spec.change_ts
    zone.finish_together()
    zone.recover(name)
    target = zone.table(name)
    known, newest = zone.high_water_mark(name, ts)
    if not known:
        newest = cdc.read_bound_micros(target, ts, dt.timedelta(0))
    window = changes
    if newest is not None:
        window = changes.filter(F.col(ts) >= cdc.micros_literal(newest - lookback // dt.timedelta(microseconds=1)))
    stamp = {"load_ts": load_ts} if load_ts is not None and "load_ts" in target.columns else None
    # The table's newest change after the merge: an applied change is at least
    # as new as the row it replaces, and a stale one is older than the mark.
    window_newest = window.agg(F.unix_micros(F.max(ts)).alias("m")).first()["m"]
    merged = cdc.delta_upsert(target, window, spec.keys, ts, "change_seq", delete_flags=delete_flags, stamp=stamp)
    zone.swap_in(merged, name)
    marks = [m for m in (newest, window_newest) if m is not None]
    zone.record_high_water_mark(name, ts, max(marks) if marks else None)
    return name


def purge_tables(zone: LandingZone, tables: Sequence[str], survivors: Callable[[], dict[str, DataFrame]],
                 copies: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]] | None = None) -> list[str]:
    """Replace ``tables`` by what ``survivors()`` keeps of each, and drop their
    backups, which would still hold purged rows.

    ``copies`` names the governed copies of purged tables, each with its origin and the function that
    makes it; they are made anew from the survivors, so no purged row stays visible in them, and
    consumers can read them throughout.

    Each parent rule sees its parent as it was before the run, also when the run is stopped and started again.
    """
    zone.finish_together()
    for table in tables:
        zone.recover(table)
    made = {copy: partial(lambda origin, derive: derive(zone.staged(origin)), *how) for copy, how in (copies or {}).items()}
    zone.replace_together(survivors(), made)
    return [*tables, *made]


def purge_audit(zone: LandingZone, counts: DataFrame, audit_table: str, run_id: str,
                audited_at: Column | None = None) -> DataFrame:
    """Append (table_name, rule, deleted_rows) rows of one dry run to the audit
    table, tagged with the run; returns this run's rows as stored."""
    rows = counts.select("table_name", "rule", F.col("deleted_rows").cast("bigint"),
                         F.lit(run_id).alias("run_id"),
                         (audited_at if audited_at is not None else F.current_timestamp()).alias("audited_at"))
    zone.append(rows, audit_table)
    return (zone.table(audit_table).filter(F.col("run_id") == run_id)
            .select("table_name", "rule", "deleted_rows"))
