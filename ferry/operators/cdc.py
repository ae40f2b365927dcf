"""Change data capture: read window, newest version per key, keyed upsert.

Row versions come from a change source ordered by a change timestamp and a
log sequence number.  The upsert is a pure DataFrame function: the caller
writes its result through a staged swap (``ferry.sinks``), so a rerun or a
replayed batch changes nothing.

Scale notes: the newest-per-key step is a ``row_number`` top-1, which Spark
plans with a partial ``WindowGroupLimit`` before the shuffle, so a key holding
a large share of the log is cut down to one row per map partition before it
moves.  The upsert broadcasts the newest changes when their count is proven
small, so a delta run never shuffles the landed table; a large batch (an
initial load) becomes one full outer join in which both sides are unique per
key, so no key is hot.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferry.functions import is_true
from ferry.operators.lookups import BROADCAST_MAX_ROWS, lookup_join, row_count_at_most

DEFAULT_LOOKBACK = dt.timedelta(minutes=10)


def read_bound_micros(target: DataFrame, ts: str = "change_ts",
                      lookback: dt.timedelta = DEFAULT_LOOKBACK) -> int | None:
    """Epoch microseconds of ``max(target.ts) - lookback``; None for an empty target.

    One scalar comes back to the driver, so the change filter can be a literal
    that Catalyst pushes into the change scan.
    """
    row = target.agg(F.unix_micros(F.max(ts)).alias("m")).first()
    if row is None or row["m"] is None:
        return None
    return row["m"] - lookback // dt.timedelta(microseconds=1)


def micros_literal(micros: int) -> Column:
    return F.timestamp_micros(F.lit(micros))


def delta_window(changes: DataFrame, target: DataFrame, lookback: dt.timedelta = DEFAULT_LOOKBACK,
                 ts: str = "change_ts") -> DataFrame:
    """Changes from ``lookback`` before the newest stored change onwards (inclusive).

    No other filter applies; an empty target selects every change.
    """
    bound = read_bound_micros(target, ts, lookback)
    if bound is None:
        return changes
    return changes.filter(F.col(ts) >= micros_literal(bound))


def latest_per_key(changes: DataFrame, keys: Sequence[str],
                   order_by: Sequence[str] = ("change_ts", "change_seq")) -> DataFrame:
    """The newest row of each key by ``order_by`` (descending, NULLs last).

    Exact repeated rows tie and one of them is kept, so repeats count once.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order_by])
    return (changes.withColumn("__rn", F.row_number().over(w))
            .filter(F.col("__rn") == 1).drop("__rn"))


def _prefixed(df: DataFrame, prefix: str, marker: str) -> DataFrame:
    return df.select(*[F.col(f"`{c}`").alias(f"{prefix}{c}") for c in df.columns], F.lit(True).alias(marker))


def _key_match(t: DataFrame, c: DataFrame, keys: Sequence[str]) -> Column:
    # Plain equality: a NULL key matches nothing, so such rows are kept (target)
    # or added (change) as they are.  Equality keys also let the join reuse the
    # hash partitioning of the newest-per-key step.
    return reduce(lambda a, b: a & b, [t[f"t__{k}"] == c[f"c__{k}"] for k in keys])


def _joined(target: DataFrame, winners: DataFrame, keys: Sequence[str], how: str = "full_outer",
            broadcast_changes: bool = False) -> DataFrame:
    t = _prefixed(target, "t__", "t__present")
    c = _prefixed(winners, "c__", "c__present")
    return t.join(F.broadcast(c) if broadcast_changes else c, _key_match(t, c, keys), how)


def _change_wins(target_cols: Sequence[str], change_cols: Sequence[str], ts: str, seq: str | None) -> Column:
    """A change applies when the key is new, the stored time is NULL, the change
    is newer, or equally new and (when both sides carry a sequence number) not
    older in sequence.  Replaying a change therefore leaves the row as it is."""
    has_c = F.col("c__present").isNotNull()
    no_t = F.col("t__present").isNull()
    t_ts, c_ts = F.col(f"t__{ts}"), F.col(f"c__{ts}")
    tie_ok = F.lit(True)
    if seq and seq in target_cols and seq in change_cols:
        t_seq, c_seq = F.col(f"t__{seq}"), F.col(f"c__{seq}")
        tie_ok = t_seq.isNull() | (c_seq >= t_seq)
    return has_c & (no_t | t_ts.isNull() | is_true(c_ts > t_ts) | is_true((c_ts == t_ts) & tie_ok))


def _chosen_columns(target: DataFrame, ccols: Sequence[str], stamp: dict[str, Column] | None) -> list[Column]:
    out = []
    for col in target.columns:
        t_col = F.col(f"t__{col}")
        if stamp and col in stamp:
            out.append(F.when(F.col("__take"), stamp[col]).otherwise(t_col).alias(col))
        elif col in ccols:
            out.append(F.when(F.col("__take"), F.col(f"c__{col}")).otherwise(t_col).alias(col))
        else:
            out.append(t_col.alias(col))
    return out


def _upsert(target: DataFrame, winners: DataFrame, keys: Sequence[str], ts: str, seq: str | None,
            delete_flags: Sequence[str], flag_col: str, stamp: dict[str, Column] | None,
            broadcast_changes: bool) -> DataFrame:
    tcols, ccols = list(target.columns), list(winners.columns)
    deleted = None
    if delete_flags and flag_col in ccols:
        deleted = is_true(F.col(f"c__{flag_col}").isin(list(delete_flags)))
    # Columns that neither the changes nor a stamp supply keep their stored value, which takes the full join.
    if not broadcast_changes or set(tcols) - set(ccols) - set(stamp or {}):
        j = _joined(target, winners, keys).withColumn("__take", _change_wins(tcols, ccols, ts, seq))
        if deleted is not None:
            j = j.filter(~(F.col("__take") & deleted))
        return j.select(*_chosen_columns(target, ccols, stamp))
    # Only keys, time and sequence of the changes are broadcast, never their texts.
    versioned = [c for c in (ts, seq) if c and c in ccols]
    slim = winners.select(*keys, *versioned)
    take = _change_wins(tcols, ccols, ts, seq)
    met = _joined(target, slim, keys, "left", broadcast_changes=True).withColumn("__take", take)
    kept = met.where("NOT __take").select(*[F.col(f"t__{c}").alias(c) for c in tcols])
    stored = target.select(*keys, *[c for c in versioned if c in tcols])
    stale = (_joined(stored, slim, keys, "inner", broadcast_changes=True).where(~take)
             .select(*[F.col(f"c__{k}").alias(k) for k in keys]))
    # The target has one row per key, so there are no more stale keys than changes.
    applied = winners.join(F.broadcast(stale), list(keys), "left_anti")
    if deleted is not None:
        applied = applied.where(~is_true(F.col(flag_col).isin(list(delete_flags))))
    types = {f.name: f.dataType for f in target.schema.fields}
    value = lambda c: stamp[c] if stamp and c in stamp else F.col(c) if c in ccols else F.lit(None)
    return kept.unionByName(applied.select(*[value(c).cast(types[c]).alias(c) for c in tcols]))


def delta_upsert(target: DataFrame, changes: DataFrame, keys: Sequence[str], ts: str = "change_ts",
                 seq: str | None = "change_seq", delete_flags: Sequence[str] = (),
                 flag_col: str = "dml_flag", stamp: dict[str, Column] | None = None,
                 changes_are_latest: bool = False, max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Merge changes into the target by key.

    Per key the newest change (by ``ts``, then ``seq``) replaces the stored row
    when it is at least as new, and is inserted when the key is absent; other
    rows stay.  ``dml_flag`` is stored, not acted on, unless ``delete_flags``
    names flags whose applied change removes the key.  ``stamp`` sets columns
    (such as ``load_ts``) on applied rows.  The output has the target's columns.

    When the changes are proven to hold at most ``max_broadcast_rows`` rows (a
    delta run's window usually does), their keys, times and sequence numbers are
    broadcast: the target is streamed once without a shuffle to drop the rows that
    are replaced, and a second, narrow scan of it finds the stale changes.  Otherwise both sides are shuffled by key
    into one full outer join; each side has one row per key, so no key is hot.  With a bound of 0 changes are not counted.
    """
    order = [ts] + ([seq] if seq else [])
    winners = changes if changes_are_latest else latest_per_key(changes, keys, order)
    small = max_broadcast_rows > 0 and row_count_at_most(changes, max_broadcast_rows)
    return _upsert(target, winners, keys, ts, seq, delete_flags, flag_col, stamp, small)


def delta_outcomes(target: DataFrame, changes: DataFrame, keys: Sequence[str], ts: str = "change_ts",
                   seq: str = "change_seq") -> DataFrame:
    """Per key of the target or of the changes: ``insert``, ``update``, ``stale``
    or ``untouched``, with the newest change judged against the stored row."""
    winners = latest_per_key(changes, keys, [ts, seq]).select(*keys, ts)
    j = _joined(target.select(*keys, ts), winners, keys)
    outcome = (F.when(F.col("c__present").isNull(), F.lit("untouched"))
               .when(F.col("t__present").isNull(), F.lit("insert"))
               .when(F.col(f"t__{ts}").isNull() | is_true(F.col(f"c__{ts}") >= F.col(f"t__{ts}")),
                     F.lit("update"))
               .otherwise(F.lit("stale")))
    return j.select(*[F.coalesce(F.col(f"t__{k}"), F.col(f"c__{k}")).alias(k) for k in keys],
                    outcome.alias("outcome"))


def delta_outcome_counts(target: DataFrame, changes: DataFrame, keys: Sequence[str], ts: str = "change_ts",
                         seq: str = "change_seq", max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Number of keys per outcome (``insert``, ``update``, ``stale``,
    ``untouched``); outcomes with no key are left out.

    With a bounded batch the newest changes are broadcast against the target,
    so only matched keys are classified and the target is never shuffled:
    untouched = stored keys - matched, inserts = changed keys - matched.
    Otherwise the per-key ``delta_outcomes`` join is counted.
    """
    spark = target.sparkSession
    if not row_count_at_most(changes, max_broadcast_rows):
        return delta_outcomes(target, changes, keys, ts, seq).groupBy("outcome").agg(
            F.count(F.lit(1)).alias("keys"))
    winners = latest_per_key(changes, keys, [ts, seq]).select(*keys, F.col(ts).alias("__c_ts"))
    matched = (target.select(*keys, F.col(ts).alias("__t_ts")).join(F.broadcast(winners), list(keys), "inner")
               .select(F.when(F.col("__t_ts").isNull() | is_true(F.col("__c_ts") >= F.col("__t_ts")),
                              F.lit("update")).otherwise(F.lit("stale")).alias("outcome")))
    counts = {r["outcome"]: r["n"] for r in matched.groupBy("outcome").agg(F.count(F.lit(1)).alias("n")).collect()}
    n_matched = sum(counts.values())
    stored, changed = target.count(), winners.count()
    rows = [("insert", changed - n_matched), ("update", counts.get("update", 0)),
            ("stale", counts.get("stale", 0)), ("untouched", stored - n_matched)]
    return spark.createDataFrame([r for r in rows if r[1] > 0], "outcome string, keys bigint")


def late_changes(target: DataFrame, changes: DataFrame, keys: Sequence[str], bound_micros: int | None,
                 ts: str = "change_ts", seq: str = "change_seq") -> DataFrame:
    """Changes a look-back read misses: stamped before the read bound yet newer
    than the stored row of their key.  Keys the target lacks are not reported."""
    c = changes
    if bound_micros is not None:
        c = c.filter(F.col(ts) < micros_literal(bound_micros))
    else:
        c = c.limit(0)
    stored = target.select(*keys, F.col(ts).alias("stored_change_ts"))
    return (lookup_join(c, stored, list(keys), "inner")
            .filter(F.col(ts) > F.col("stored_change_ts"))
            .dropDuplicates([seq]))
