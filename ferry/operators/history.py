"""Versions of a record in time: validity periods, and each version next to the one before it.

One record may own a large share of a change log, so no task sorts all versions of a
key.  Versions are ordered within a key and a UTC day; what crosses midnight comes from a table with
one row per key and day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = "__day"


def _by_day(df: DataFrame, ts: str) -> DataFrame:
    return df.withColumn(DAY, F.floor(F.unix_seconds(ts) / 86_400))


def validity_periods(versions: DataFrame, keys: Sequence[str], ts: str, rank: Sequence[str]) -> DataFrame:
    """The versions that count, with ``valid_from`` and ``valid_to`` in place of ``ts``.

    Of versions of one key with equal ``ts`` the last by ``rank`` counts (NULLs lose); copies count
    once.  A version is valid until the next one of its key; ``valid_to`` is NULL for the newest.
    """
    days = _by_day(versions, ts)
    order = Window.partitionBy(*keys, DAY).orderBy(ts, *[F.col(c).asc_nulls_first() for c in rank])
    after = days.groupBy(*keys, DAY).agg(F.min(ts).alias("__first"))
    after = after.select(*keys, DAY, F.lead("__first").over(Window.partitionBy(*keys).orderBy(DAY)).alias("__later"))
    counted = days.withColumn("__next", F.lead(ts).over(order)).where(F.col("__next").isNull() | (F.col("__next") != F.col(ts)))
    return (counted.join(after, [*keys, DAY]).withColumn("valid_to", F.coalesce("__next", "__later"))
            .withColumnRenamed(ts, "valid_from").drop(DAY, "__next", "__later"))


def with_previous(rows: DataFrame, keys: Sequence[str], ts: str, seq: str, columns: Sequence[str]) -> DataFrame:
    """Each distinct change with ``previous``: the ``columns`` of the change just before it, NULL for a key's first.

    Changes are ordered by ``ts``, then ``seq``; rows with equal ``seq`` are copies, of which one stays.
    """
    days = _by_day(rows, ts)
    order = Window.partitionBy(*keys, DAY).orderBy(ts, seq)
    copy = F.lag(seq).over(order).eqNullSafe(F.col(seq))
    carried = F.struct(ts, *columns)
    last = days.groupBy(*keys, DAY).agg(F.max_by(carried, F.struct(ts, seq)).alias("__last"))
    before = last.select(*keys, DAY, F.lag("__last").over(Window.partitionBy(*keys).orderBy(DAY)).alias("__earlier"))
    return (days.withColumn("__copy", copy).where("NOT __copy").withColumn("__same_day", F.lag(carried).over(order))
            .join(before, [*keys, DAY]).withColumn("previous", F.coalesce("__same_day", "__earlier"))
            .drop(DAY, "__copy", "__same_day", "__earlier"))


def version_at(facts: DataFrame, versions: DataFrame, keys: Sequence[str], ts: str, rank: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """``facts`` with ``version``, the newest version of their key that isn't later than their own ``ts``, and ``versioned``.

    ``version`` is a struct of ``ts``, ``rank`` and ``columns``, NULL if all versions are later; ``versioned`` tells whether the key has
    any.  Of versions with equal ``ts`` the last by ``rank`` counts (NULLs lose).  Each fact stays one row.
    """
    carried = versions.select(*keys, ts, F.struct(ts, *rank, *columns).alias("__version"))
    own = facts.select(*keys, ts, F.struct(*facts.columns).alias("__fact"))
    days = _by_day(carried.unionByName(own, allowMissingColumns=True), ts)
    upto = (Window.partitionBy(*keys, DAY).orderBy(ts, F.col("__fact").isNotNull(), "__version")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    newest = days.groupBy(*keys, DAY).agg(F.max("__version").alias("__last"))
    key = Window.partitionBy(*keys)
    before = newest.select(*keys, DAY, (F.count("__last").over(key) > 0).alias("versioned"),
                           F.last("__last", ignorenulls=True).over(key.orderBy(DAY).rowsBetween(Window.unboundedPreceding, -1)).alias("__earlier"))
    return (days.withColumn("__same_day", F.last("__version", ignorenulls=True).over(upto)).where("__fact IS NOT NULL")
            .join(before, [*keys, DAY], "left").select("__fact.*", F.coalesce("__same_day", "__earlier").alias("version"), "versioned"))


def changed_columns(columns: Sequence[str]) -> Column:
    """Names of the columns that differ from ``previous``, joined by commas; NULL without a previous change."""
    differs = [F.when(~F.col(c).eqNullSafe(F.col(f"previous.{c}")), F.lit(c)) for c in columns]
    return F.when(F.col("previous").isNotNull(), F.concat_ws(",", *differs))
