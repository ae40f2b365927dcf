"""Streaming jobs over the header change log of system PR1.

Each job consumes ``doc_head_hist`` files of the source folder as a stream
with the declared schema and stops when the available files are consumed
(``availableNow``); run again, it resumes from its checkpoint and only new
files are read.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.operators import masking
from ferry.plans.orders import specs
from ferry.sinks import LandingZone
from ferry.sources import read_change_stream
from ferry.sources.schemas import DECLARED
from ferry.streaming import BUCKET, append_stream, distinct_count_stream, upsert_stream

# Streamed tables live in a database of their own per change source: a
# stream's checkpoint belongs to its target table, and the batch loads rebuild
# ``pr1.doc_head_pr1`` at will.
STREAM_DATABASE = "pr1_stream"
# Partitions of the streamed headers, by a hash of their key; more for larger tables.
KEY_BUCKETS = 16
REDACTED_COLUMNS = ["sold_to", "created_by", "changed_by", "header_text"]


def stream_zone(spark: SparkSession, source_dir: str) -> LandingZone:
    """The landing database of the streams fed by one source folder."""
    digest = hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:10]
    return LandingZone.for_session(spark, f"{STREAM_DATABASE}_{digest}")


def _hist_stream(spark: SparkSession, source_dir: str, max_files: int | None = None) -> DataFrame:
    return specs.source(spark, source_dir).stream("doc_head_hist", max_files)


def upsert_headers(spark: SparkSession, source_dir: str, zone: LandingZone, log: str, max_files: int | None = None,
                   max_batches: int | None = None) -> DataFrame:
    """Header changes from the files that ``log`` names, upserted batch by batch into ``doc_head_pr1`` of ``zone``.

    The table starts as the header snapshot with a NULL flag.  A batch takes ``max_files`` files, and rewrites only the partitions
    of the keys it changes.  After ``max_batches`` batches the stream stops; called again, it goes on with the rest.
    """
    src, table = specs.source(spark, source_dir), specs.HEAD.landed_name
    changes = read_change_stream(spark, log, DECLARED["doc_head_hist"], max_files)
    upsert_stream(changes, zone, table, specs.HEADER_KEYS, buckets=KEY_BUCKETS, max_batches=max_batches,
                  initial=lambda: src.doc_head.withColumn("dml_flag", F.lit(None).cast("string")))
    return zone.table(table).drop("change_seq", BUCKET)


def delta_stream_head(spark: SparkSession, source_dir: str) -> DataFrame:
    """Header changes upserted batch by batch into ``doc_head_pr1`` of the
    streaming landing database, which starts as the header snapshot with a
    NULL flag.  No look-back applies: late changes still win when they are
    newer than the stored row."""
    return upsert_headers(spark, source_dir, stream_zone(spark, source_dir), f"{source_dir.rstrip('/')}/doc_head_hist[.]parquet")


def redacted_changes_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """The change log with user and customer columns NULL, appended to
    ``doc_head_hist_pr1_perf`` as it arrives."""
    zone = stream_zone(spark, source_dir)
    rows = masking.mask_null(_hist_stream(spark, source_dir), REDACTED_COLUMNS)
    table = "doc_head_hist_pr1_perf"
    append_stream(rows, zone, table)
    return zone.table(table)


def anonymized_changes_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """The changing user of each change masked (robots and non-person users
    kept) with its type and timezone, appended to ``doc_head_hist_pr1_anon``."""
    zone = stream_zone(spark, source_dir)
    src = specs.source(spark, source_dir)
    lk = specs.identity_lookups(src, with_org=False)
    rows = _hist_stream(spark, source_dir).select("change_seq", "client", "doc_no", "change_ts", "dml_flag",
                                                  "changed_by")
    rows = lk.attach_client_zone(lk.attach_user(lk.attach_bot(rows, "changed_by"), "changed_by", "client"),
                                 "client")
    rows = rows.select("change_seq", "client", "doc_no", "change_ts", "dml_flag",
                       masking.masked_user_expr("changed_by").alias("changed_by"),
                       masking.user_type_expr("changed_by").alias("user_type_changed_by"),
                       masking.user_timezone_expr("changed_by").alias("timezone_changed_by"))
    table = "doc_head_hist_pr1_anon"
    append_stream(rows, zone, table)
    return zone.table(table)


def change_counts_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running number of distinct changes per client and change flag."""
    zone = stream_zone(spark, source_dir)
    table = "change_counts_pr1"
    distinct_count_stream(_hist_stream(spark, source_dir), ["client", "dml_flag"], "change_seq", zone, table)
    return zone.table(table)


_HEAD_COLS = ("client, doc_no, doc_type, sales_org, sold_to, created_by, created_on, changed_by, net_value, "
              "currency, header_text, change_ts")

DELTA_STREAM_HEAD_SQL = f"""
WITH u AS (
  SELECT {_HEAD_COLS}, CAST(NULL AS VARCHAR) AS dml_flag, 0 AS src, CAST(NULL AS BIGINT) AS change_seq
  FROM doc_head
  UNION ALL
  SELECT {_HEAD_COLS}, dml_flag, 1 AS src, change_seq FROM doc_head_hist)
SELECT {_HEAD_COLS}, dml_flag FROM u
QUALIFY row_number() OVER (PARTITION BY client, doc_no
                           ORDER BY change_ts DESC, src DESC, change_seq DESC NULLS LAST) = 1
"""

REDACTED_CHANGES_STREAM_SQL = """
SELECT change_seq, client, doc_no, doc_type, sales_org, CAST(NULL AS VARCHAR) AS sold_to,
       CAST(NULL AS VARCHAR) AS created_by, created_on, CAST(NULL AS VARCHAR) AS changed_by, net_value, currency,
       CAST(NULL AS VARCHAR) AS header_text, change_ts, dml_flag
FROM doc_head_hist
"""

ANONYMIZED_CHANGES_STREAM_SQL = """
WITH bots AS (SELECT DISTINCT bot_id FROM bot_list),
users AS (SELECT DISTINCT ON (client, user_name) client, user_name, user_type, tzone FROM sys_users),
ctz AS (SELECT DISTINCT ON (client) client, tzone FROM client_tz)
SELECT h.change_seq, h.client, h.doc_no, h.change_ts, h.dml_flag,
       CASE WHEN b.bot_id IS NOT NULL THEN h.changed_by
            WHEN u.user_name IS NOT NULL AND u.user_type IS NOT NULL AND u.user_type NOT IN ('A', ' ')
            THEN h.changed_by END AS changed_by,
       CASE WHEN b.bot_id IS NOT NULL THEN 'R' ELSE u.user_type END AS user_type_changed_by,
       coalesce(u.tzone, z.tzone) AS timezone_changed_by
FROM doc_head_hist h LEFT JOIN bots b ON b.bot_id = h.changed_by
LEFT JOIN users u ON u.client = h.client AND u.user_name = h.changed_by
LEFT JOIN ctz z ON z.client = h.client
"""

CHANGE_COUNTS_STREAM_SQL = """
SELECT client, dml_flag, count(DISTINCT change_seq) AS changes FROM doc_head_hist GROUP BY client, dml_flag
"""
