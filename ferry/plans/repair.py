"""Finding and repairing what delta loads missed, by checksums over ranges of keys.

A delta reads changes from shortly before the newest stored one, so a change that was committed later never arrives.
Here landed table and change log are compared whole, but only by keys, times and a hash of each row, added up to one
checksum per key range.  Full rows are read, and partitions rewritten, only where the checksums differ.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferry.operators import cdc
from ferry.sinks import LandingZone

RANGE = "key_range"


def in_ranges(df: DataFrame, key_range: Column) -> DataFrame:
    """``df`` with the column that a table to be repaired is partitioned by."""
    return df.withColumn(RANGE, key_range)


def row_hash(columns: Sequence[str]) -> Column:
    """Hash of a row's values; which of them are NULL counts too."""
    return F.xxhash64(*columns, *[F.isnull(c) for c in columns])


def differing_ranges(landed: DataFrame, changes: DataFrame, keys: Sequence[str], columns: Sequence[str], key_range: Column,
                     ts: str = "change_ts", seq: str = "change_seq", flag: str = "dml_flag") -> DataFrame:
    """Ranges in which the landed rows aren't those that the newest change of each key asks for.

    Keys without a change, or landed in a newer version, are as they should be.
    """
    side = lambda df, logged, number, flagged: df.select(
        *keys, F.struct(F.col(ts).alias("ts"), F.lit(logged).alias("logged"), number.alias("seq"), flagged.alias("flag"), row_hash(columns).alias("row")).alias("v"))
    both = side(landed, 0, F.lit(None).cast("long"), F.lit(None).cast("string")).union(side(changes, 1, F.col(seq), F.col(flag)))
    # Both aggregates combine before the shuffle, so a key with very many changes is no burden.
    newest = both.groupBy(*keys).agg(F.max("v").alias("v"), F.max(F.when(F.col("v.logged") == 0, F.col("v.row"))).alias("is"))
    due = F.when(F.col("v.flag").eqNullSafe("D"), None).otherwise(F.col("v.row"))
    return (newest.select(key_range.alias(RANGE), "is", due.alias("due")).groupBy(RANGE)
            .agg(F.bit_xor("is").alias("a"), F.bit_xor("due").alias("b"), F.count("is").alias("n"), F.count("due").alias("m"))
            .where("n != m OR NOT a <=> b").select(RANGE))


def repairs(landed: DataFrame, newest: DataFrame, keys: Sequence[str], columns: Sequence[str], ts: str = "change_ts",
            flag: str = "dml_flag") -> DataFrame:
    """Keys to ``insert``, ``update`` or ``delete``, with the landed and the due row as structs."""
    facts = F.struct(*columns)
    here = landed.select(*keys, facts.alias("landed"))
    there = newest.select(*keys, facts.alias("due"), F.col(flag).eqNullSafe("D").alias("deleted"))
    current = F.coalesce(F.col(f"due.{ts}") >= F.col(f"landed.{ts}"), F.lit(True))
    kind = (F.when(F.col("landed").isNull(), F.when(~F.col("deleted"), "insert"))
            .when(current & F.col("deleted"), "delete").when(current & ~F.col("due").eqNullSafe(F.col("landed")), "update"))
    return there.join(here, list(keys), "left").withColumn("repair", kind).where("repair IS NOT NULL")


def repair_landed(zone: LandingZone, table: str, changes: DataFrame, keys: Sequence[str], columns: Sequence[str], key_range: Column,
                  ts: str = "change_ts", seq: str = "change_seq") -> DataFrame:
    """Bring ``table``, partitioned by ``in_ranges``, in line with its change log; returns what was repaired.

    One row per repaired key: the keys, repair, landed_change_ts and source_change_ts, kept as ``<table>_repairs``.  Changes of any
    age count and repeated ones count once.  Columns of the table that the log lacks are NULL in repaired rows.
    """
    landed, report = zone.table(table), f"{table}_repairs"
    differing = [r[RANGE] for r in differing_ranges(landed, changes, keys, columns, key_range, ts, seq).collect()]
    again = landed.where(F.col(RANGE).isin(differing))
    newest = cdc.latest_per_key(in_ranges(changes, key_range).where(F.col(RANGE).isin(differing)), keys, [ts, seq])
    found = repairs(again, newest, keys, columns, ts)
    zone.write(found.select(*keys, "repair", "due", F.col(f"landed.{ts}").alias("landed_change_ts"), F.col(f"due.{ts}").alias("source_change_ts")), report)
    found = zone.table(report)
    kept = again.join(found.select(*keys), list(keys), "left_anti")
    due = in_ranges(found.where("repair != 'delete'").select("due.*"), key_range)
    repaired = kept.unionByName(due, allowMissingColumns=True)
    left = {r[RANGE] for r in repaired.select(RANGE).distinct().collect()}
    if left:
        zone.replace_partitions(repaired, table)
    for emptied in sorted(set(differing) - left):
        zone.empty_partition(table, emptied)
    if not differing_ranges(zone.table(table), changes, keys, columns, key_range, ts, seq).isEmpty():
        raise RuntimeError(f"{table} still differs from its change log after the repair")
    return zone.table(report).drop("due")
