"""Joins of points in time with periods, over bins of time.

A condition such as "between start and end" alone makes Spark compare every row with every other.  Here each point has one
bin and each period the bins it touches, so only rows near each other meet, in an ordinary equality join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BIN = "__bin"


def _micros(c: str | Column) -> Column:
    return F.unix_micros((F.col(c) if isinstance(c, str) else c).cast("timestamp"))


def in_bins(points: DataFrame, at: str, periods: DataFrame, start: str, end: str) -> tuple[DataFrame, DataFrame]:
    """Both tables with a column ``__bin``; points get one row each, periods one for each bin they touch.

    Bins are as wide as a period is long on average, so there are about two per period, however long some of them are.
    Rows without a time and periods that end before they start match nothing.
    """
    length = periods.agg(F.avg(_micros(end) - _micros(start)).alias("micros")).first()["micros"]
    width = max(int(length or 0), 1_000_000)
    number = lambda c: F.floor(_micros(c) / F.lit(width)).cast("long")
    sound = periods.where(F.col(end) >= F.col(start))
    return points.withColumn(BIN, number(at)), sound.withColumn(BIN, F.explode(F.sequence(number(start), number(end))))


def join_within(points: DataFrame, periods: DataFrame, at: str, start: str, end: str, on: Sequence[str] = (), how: str = "inner") -> DataFrame:
    """Points with each period (both ends included) that they lie in and whose ``on`` columns are equal.

    ``how`` is ``inner``, ``left_semi`` or ``left_anti``.  Other columns of the two tables need names of their own.
    """
    binned, periods = in_bins(points, at, periods, start, end)
    keys = [*on, BIN]
    periods = periods.withColumnsRenamed({k: f"__of_{k}" for k in keys})
    meet = (F.col(start) <= F.col(at)) & (F.col(at) <= F.col(end))
    for k in keys:
        meet = meet & (F.col(k) == F.col(f"__of_{k}"))
    return binned.join(periods, meet, how).drop(BIN, *[f"__of_{k}" for k in keys])
