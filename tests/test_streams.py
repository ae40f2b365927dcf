"""Streaming change jobs: batch boundaries, restarts and replays do not
change the result."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from ferry.operators import masking
from ferry.plans.orders import streams
from ferry.sinks import LandingZone
from ferry.sources import SourceFolder, read_change_stream
from ferry.sources.schemas import DOC_HEAD_HIST
from ferry.streaming import append_stream, distinct_count_stream, upsert_stream
from tests.oracle import assert_same, duckdb_over


def _split_source(spark, folder, parts):
    """The change log rewritten as several files, so a stream reads it in
    several micro-batches (one file each)."""
    out = tempfile.mkdtemp(prefix="stream-src-", dir="/tmp")
    hist = SourceFolder(spark, folder).doc_head_hist
    return hist, out, [hist.filter(F.abs(F.hash("change_seq")) % parts == i) for i in range(parts)]


def _stream(spark, out):
    return read_change_stream(spark, out, DOC_HEAD_HIST, max_files_per_trigger=1)


def test_upsert_stream_equals_batch_after_restart(spark, odd):
    _, out, pieces = _split_source(spark, odd, 4)
    zone = LandingZone.for_session(spark, "stream_tests_upsert")
    head = SourceFolder(spark, odd).doc_head.withColumn("dml_flag", F.lit(None).cast("string"))
    for piece in pieces[:2]:
        piece.write.mode("append").parquet(out)
    upsert_stream(_stream(spark, out), zone, "doc_head_pr1", ["client", "doc_no"], initial=lambda: head)
    for piece in pieces[2:]:
        piece.write.mode("append").parquet(out)
    upsert_stream(_stream(spark, out), zone, "doc_head_pr1", ["client", "doc_no"], initial=lambda: head)
    upsert_stream(_stream(spark, out), zone, "doc_head_pr1", ["client", "doc_no"], initial=lambda: head)
    assert_same(zone.table("doc_head_pr1").drop("change_seq"), duckdb_over(odd), streams.DELTA_STREAM_HEAD_SQL)


def test_append_stream_lands_each_row_once(spark, odd):
    _, out, pieces = _split_source(spark, odd, 3)
    zone = LandingZone.for_session(spark, "stream_tests_append")
    pieces[0].write.mode("append").parquet(out)

    def rows():
        return masking.mask_null(_stream(spark, out), streams.REDACTED_COLUMNS)

    append_stream(rows(), zone, "perf")
    for piece in pieces[1:]:
        piece.write.mode("append").parquet(out)
    append_stream(rows(), zone, "perf")
    append_stream(rows(), zone, "perf")
    assert_same(zone.table("perf"), duckdb_over(odd), streams.REDACTED_CHANGES_STREAM_SQL)


def test_distinct_counts_ignore_copies_in_later_batches(spark, odd):
    hist, out, _ = _split_source(spark, odd, 1)
    zone = LandingZone.for_session(spark, "stream_tests_counts")
    # the same log twice, in different files: every row arrives again later
    hist.repartition(3).write.mode("append").parquet(out)
    distinct_count_stream(_stream(spark, out), ["client", "dml_flag"], "change_seq", zone, "counts")
    hist.repartition(2).write.mode("append").parquet(out)
    distinct_count_stream(_stream(spark, out), ["client", "dml_flag"], "change_seq", zone, "counts")
    assert_same(zone.table("counts"), duckdb_over(odd), streams.CHANGE_COUNTS_STREAM_SQL)


def test_a_stopped_stream_goes_on_and_a_batch_rewrites_only_its_partitions(spark, odd):
    _, out, pieces = _split_source(spark, odd, 2)
    zone, keys = LandingZone.for_session(spark, "stream_tests_buckets"), ["client", "doc_no"]
    head = SourceFolder(spark, odd).doc_head.withColumn("dml_flag", F.lit(None).cast("string"))
    run = lambda **kw: upsert_stream(_stream(spark, out), zone, "heads", keys, initial=lambda: head, buckets=8, **kw)
    for piece in (pieces[0], pieces[1], pieces[0]):
        piece.coalesce(1).write.mode("append").parquet(out)
    run(max_batches=2)
    assert not zone.table("heads").isEmpty()
    rest = run()
    assert [p["batchId"] for p in rest.recentProgress if p["numInputRows"]] == [2]
    assert_same(zone.table("heads").drop("change_seq", "key_bucket"), duckdb_over(odd), streams.DELTA_STREAM_HEAD_SQL)
    before = set(zone.table("heads").inputFiles())
    spark.read.parquet(out).limit(1).withColumn("change_ts", F.timestamp_seconds(F.lit(4_000_000_000))).coalesce(1).write.mode("append").parquet(out)
    run()
    changed = before - set(zone.table("heads").inputFiles())
    assert len({f.rsplit("/", 2)[1] for f in changed}) == 1


def test_a_merge_moves_the_changes_but_not_the_landed_table(spark, odd, capsys, monkeypatch):
    _, out, pieces = _split_source(spark, odd, 2)
    zone, keys, plans = LandingZone.for_session(spark, "stream_tests_layout"), ["client", "doc_no"], []
    head = SourceFolder(spark, odd).doc_head.withColumn("dml_flag", F.lit(None).cast("string"))
    run = lambda buckets: upsert_stream(_stream(spark, out), zone, "heads", keys, initial=lambda: head, buckets=buckets)
    write = zone.write

    def explained(df, *args, **kw):
        capsys.readouterr()
        df.explain()
        plans.append(capsys.readouterr().out)
        write(df, *args, **kw)

    pieces[0].coalesce(1).write.mode("append").parquet(out)
    run(4)
    pieces[1].coalesce(1).write.mode("append").parquet(out)
    monkeypatch.setattr(zone, "write", explained)
    run(6)
    relaid, merged = plans
    assert "SortMergeJoin" not in relaid and zone.bucket_count("heads") == 6
    # The changes move twice: to find the newest of each key, and to its bucket.
    assert "Bucketed: true" in merged and merged.count("Exchange hashpartitioning") == 2
    assert_same(zone.table("heads").drop("change_seq", "key_bucket"), duckdb_over(odd), streams.DELTA_STREAM_HEAD_SQL)
