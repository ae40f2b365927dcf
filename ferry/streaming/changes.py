"""Structured Streaming versions of the change jobs.

A change log arrives as files; each job reads it with ``readStream`` and the
declared schema and records progress in a checkpoint under the cluster's
shared checkpoint folder, so a stopped job resumes where it left off.

* ``upsert_stream``: keyed upsert of every micro-batch into a landed table
  (``foreachBatch``).  The merge keeps the change sequence in the target and
  is order-independent (newest ``change_ts``, then highest ``change_seq``),
  so batch boundaries, replays and restarts give the same table.
* ``append_stream``: row-wise transformed changes appended to a table through
  the file sink, whose commit log makes a replayed batch land once.
* ``distinct_count_stream``: running counts of distinct ids per group, with
  the ids de-duplicated in checkpointed state (RocksDB recommended), so a copy
  arriving in a later batch counts once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ferry.operators import cdc
from ferry.sinks import LandingZone


# Column that a table partitioned by its keys is partitioned by.
BUCKET = "key_bucket"


def _run(writer, available_now: bool, stopped: Callable[[], bool] = lambda: False) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    q = writer.start()
    if available_now:
        try:
            q.awaitTermination()
        except StreamingQueryException:
            if not stopped():
                raise
    return q


def upsert_stream(changes: DataFrame, zone: LandingZone, table: str, keys: Sequence[str],
                  initial: Callable[[], DataFrame] | None = None, ts: str = "change_ts", seq: str = "change_seq",
                  checkpoint: str | None = None, available_now: bool = True, buckets: int | None = None,
                  max_batches: int | None = None) -> StreamingQuery:
    """Upsert each micro-batch of ``changes`` into ``table``.

    When the table does not exist yet it is created from ``initial()`` (with a
    NULL ``seq`` column added if missing) before the stream starts; the
    checkpoint is tied to the table, so an existing table resumes its stream.

    With ``buckets`` the table is partitioned by a hash of its keys (column ``key_bucket``), and a batch reads and
    rewrites only the partitions of the keys it changes; choose as many as keep a partition at a few hundred MB.
    Each partition is one Spark bucket of the keys, so a merge shuffles the changes but never the table.  A table with
    another layout is laid out anew before the stream starts.  Without ``buckets`` every batch goes through a staged swap of the table.

    ``max_batches`` stops the stream after so many finished batches; the next start goes on with the rest.
    """
    checkpoint = checkpoint or zone.checkpoint_location(table)
    # The hash is the one that Spark deals rows to buckets by.
    bucketed = lambda df: df.withColumn(BUCKET, F.pmod(F.hash(*keys), F.lit(buckets))).repartition(buckets, *keys) if buckets else df
    layout = {"partition_by": [BUCKET], "bucket_by": (buckets, list(keys))} if buckets else {}
    if not zone.exists(table):
        zone.recover(table)
    if not zone.exists(table):
        if initial is None:
            raise ValueError(f"{table} does not exist and no initial content was given")
        start = initial()
        if seq not in start.columns:
            start = start.withColumn(seq, F.lit(None).cast("bigint"))
        zone.swap_in(bucketed(start), table, **layout)
    elif buckets and zone.bucket_count(table) != buckets:
        zone.recover(table)
        zone.swap_in(bucketed(zone.table(table).drop(BUCKET)), table, **layout)
    finished: list[int] = []

    def merge(batch: DataFrame, batch_id: int) -> None:
        if len(finished) == max_batches:
            raise InterruptedError(f"stopped after {max_batches} batches as asked")
        zone.recover(table)
        if buckets:
            touched = [r[0] for r in batch.select(F.pmod(F.hash(*keys), F.lit(buckets))).distinct().collect()]
            # Older changes of a key go before the rest is dealt to the buckets, so a hot key stays small.
            newest = bucketed(cdc.latest_per_key(batch, keys, [ts, seq]))
            merged = lambda stored: cdc.delta_upsert(stored, newest, keys, ts, seq, changes_are_latest=True, max_broadcast_rows=0)
            if len(touched) == buckets:
                zone.swap_in(merged(zone.table(table)), table, keep_backup=False, **layout)
            elif touched:
                zone.replace_partitions(merged(zone.table(table).where(F.col(BUCKET).isin(touched))), table, layout["bucket_by"])
        else:
            zone.swap_in(cdc.delta_upsert(zone.table(table), batch, keys, ts, seq), table)
        finished.append(batch_id)

    writer = changes.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _run(writer, available_now, lambda: len(finished) == max_batches)


def append_stream(rows: DataFrame, zone: LandingZone, table: str, checkpoint: str | None = None,
                  available_now: bool = True) -> StreamingQuery:
    """Append a row-wise transformed stream to ``table`` exactly once."""
    checkpoint = checkpoint or zone.checkpoint_location(table)
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    q = writer.toTable(zone.qualified(table))
    if available_now:
        q.awaitTermination()
    return q


def distinct_count_stream(rows: DataFrame, group_cols: Sequence[str], id_col: str, zone: LandingZone, table: str,
                          count_col: str = "changes", checkpoint: str | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Keep ``count(DISTINCT id_col)`` per group in checkpointed state and write
    the full result table after every micro-batch (complete mode)."""
    checkpoint = checkpoint or zone.checkpoint_location(table)
    counts = (rows.select(*group_cols, id_col).dropDuplicates([id_col])
              .groupBy(*group_cols).agg(F.count(F.lit(1)).alias(count_col)))

    def publish(batch: DataFrame, batch_id: int) -> None:
        zone.swap_in(batch, table, keep_backup=False)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    return _run(writer, available_now)
