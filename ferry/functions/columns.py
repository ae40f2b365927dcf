"""Built-in column expressions (JVM side, inside whole-stage codegen).

None of these is a Python UDF.  ANSI mode is on in Spark 4, so digits held as
text are read with ``try_cast`` and bad text gives NULL instead of an error.
Timestamps are instants; the UTC helpers work from epoch microseconds and do
not depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MICROS_PER_DAY = 86_400_000_000


def is_true(predicate: Column) -> Column:
    """TRUE only where the predicate is TRUE; NULL reads FALSE (SQL DELETE semantics)."""
    return F.coalesce(predicate, F.lit(False))


def not_true(predicate: Column) -> Column:
    """TRUE where the predicate is FALSE or NULL: the rows a SQL ``DELETE ...
    WHERE predicate`` keeps.  Written as ``NOT p OR p IS NULL`` (not with
    ``coalesce``) so that simple comparisons still reach the Parquet scan."""
    return (~predicate) | predicate.isNull()


def typed_null(dtype: T.DataType) -> Column:
    """A NULL of the given type, so a masked column keeps its type."""
    return F.lit(None).cast(dtype)


def _six_digits(text: Column) -> Column:
    return F.coalesce(text.rlike("^[0-9]{6}$"), F.lit(False))


def hhmmss_seconds(text: Column) -> Column:
    """Seconds of an ``HHMMSS`` text; NULL unless exactly six digits."""
    hh = F.substring(text, 1, 2).try_cast("int")
    mm = F.substring(text, 3, 2).try_cast("int")
    ss = F.substring(text, 5, 2).try_cast("int")
    return F.when(_six_digits(text), hh * 3600 + mm * 60 + ss)


def hhmmss_hours(text: Column, sign: Column | None = None) -> Column:
    """``HH + MM/60 + SS/3600`` as a double.

    With ``sign`` the sign applies to the whole value (``-`` with ``033000``
    is -3.5); a NULL or unknown sign gives NULL.  Without it the value is
    unsigned (daylight-saving shifts).  Text that is not six digits gives NULL.
    """
    hh = F.substring(text, 1, 2).try_cast("double")
    mm = F.substring(text, 3, 2).try_cast("double")
    ss = F.substring(text, 5, 2).try_cast("double")
    hours = F.when(_six_digits(text), hh + mm / F.lit(60.0) + ss / F.lit(3600.0))
    if sign is None:
        return hours
    return (F.when(sign == F.lit("+"), hours)
            .when(sign == F.lit("-"), -hours))


def weekday_sunday_seven(col: Column) -> Column:
    """Weekday ``1`` reads ``'7'``; every other value, 7 included, stays as it is."""
    return F.when(F.coalesce(col.try_cast("int") == F.lit(1), F.lit(False)), F.lit("7")).otherwise(col)


def sha1_text(col: Column) -> Column:
    """Lower-case hex SHA-1 of the UTF-8 text; NULL stays NULL.  Unsalted: equal
    values stay joinable, and short values can be guessed, so this is
    pseudonymisation, not anonymity."""
    return F.sha1(col.cast("string"))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the UTC month of an instant."""
    return F.trunc(utc_date(ts), "month")


def utc_literal(value: dt.datetime | str) -> Column:
    """A timestamp literal for a UTC wall-clock time, independent of the session zone."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    micros = (value - epoch) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))
