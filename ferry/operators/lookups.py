"""Lookup (dimension) tables: de-duplication, size-checked broadcast, and
salted joins for lookups too large to broadcast.

Identity tables grow with the source system, so no lookup is broadcast on
faith.  ``bounded_broadcast`` counts at most ``max_rows + 1`` rows of the
prepared (projected, de-duplicated) lookup; under the bound it is broadcast
and the fact table is never shuffled.  Above it ``salted_left_join`` shuffles
both sides by key plus a salt: each fact row gets one of ``salts`` values from
a hash of the whole row, each lookup row is repeated once per salt, so a key
that holds a third of the facts (a technical user, a hot client) is spread
over ``salts`` tasks instead of landing in one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper bound on rows of a broadcast lookup.  Lookups are projected to a few
# short text columns (< 200 bytes a row), so this keeps a broadcast well
# under 100 MB per executor.
BROADCAST_MAX_ROWS = 500_000


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads no more than needed."""
    return df.limit(max_rows + 1).count() <= max_rows


def tables_at_most(frames: dict[str, DataFrame], max_rows: int) -> dict[str, bool]:
    """``row_count_at_most`` for several tables in one Spark job.

    Each table is cut at ``max_rows + 1`` rows and projected to no column,
    so a Parquet scan reads row counts only.  Checking a raw table bounds any
    projection or de-duplication of it, so callers check the source table
    and broadcast what they derive from it.
    """
    if not frames:
        return {}
    parts = [df.limit(max_rows + 1).select(F.lit(name).alias("t")) for name, df in frames.items()]
    union = reduce(lambda a, b: a.unionByName(b), parts)
    counts = {r["t"]: r["n"] for r in union.groupBy("t").agg(F.count(F.lit(1)).alias("n")).collect()}
    return {name: counts.get(name, 0) <= max_rows for name in frames}


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` when its row count is proven to be at most ``max_rows``."""
    if row_count_at_most(df, max_rows):
        return F.broadcast(df)
    return df


def distinct_lookup(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key.  Rows equal in their key are copies, so any one stands
    for all; this also keeps a repeated lookup row from multiplying facts."""
    return df.dropDuplicates(keys)


# Ways a hot join key is split when its lookup is shuffled instead of broadcast.
JOIN_SALTS = 16


def salted_left_join(fact: DataFrame, lookup: DataFrame, on: list[str], salts: int = JOIN_SALTS,
                     how: str = "left") -> DataFrame:
    """``fact <how> JOIN lookup USING (on)`` with every key split ``salts`` ways.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``.  The salt
    is a hash of the fact row's own values, so a re-run task computes the same
    salt for the same row.  The lookup must hold one row per key (each fact row
    meets exactly one copy of it).
    """
    salted_fact = fact.withColumn("__salt", F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in fact.columns]),
                                                   F.lit(salts)).cast("int"))
    salted_lookup = lookup.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted_fact.join(salted_lookup, [*on, "__salt"], how).drop("__salt")


def lookup_join(fact: DataFrame, lookup: DataFrame, on: list[str], how: str = "left",
                max_rows: int = BROADCAST_MAX_ROWS, salts: int = JOIN_SALTS) -> DataFrame:
    """Join a large table with a keyed lookup: broadcast when the lookup is
    proven small, otherwise a salted shuffle join (see ``salted_left_join``).
    The lookup must hold one row per key.  Existence joins (``left_semi``,
    ``left_anti``) take any lookup and are left to Spark, which broadcasts a small
    side and splits hot keys."""
    if how in ("left_semi", "left_anti"):
        return fact.join(lookup, on, how)
    if row_count_at_most(lookup, max_rows):
        return fact.join(F.broadcast(lookup), on, how)
    return salted_left_join(fact, lookup, on, salts, how)
