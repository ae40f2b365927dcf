"""Change-capture jobs and change-log reports of the order headers.

The target of a header delta is the header snapshot with a NULL change flag;
the changes are the header change log.  Versions order by ``change_ts`` and
then ``change_seq``; rows sharing a ``change_seq`` are replayed copies.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferry.functions import utc_literal, utc_month
from ferry.operators import cdc
from ferry.plans import loads
from ferry.plans.orders import specs

KEYS = specs.HEADER_KEYS
HEAD_COLS = ("client, doc_no, doc_type, sales_org, sold_to, created_by, created_on, changed_by, net_value, "
             "currency, header_text, change_ts")
HIST_COLS = f"change_seq, {HEAD_COLS}, dml_flag"
BOUND_SQL = ("COALESCE((SELECT max(change_ts) - INTERVAL 10 MINUTE FROM doc_head), "
             "TIMESTAMPTZ '0001-01-01 00:00:00+00')")


def _src(spark, source_dir):
    return specs.source(spark, source_dir)


def _target(src) -> DataFrame:
    """The landed headers a delta run starts from: the snapshot plus a NULL flag."""
    return src.doc_head.withColumn("dml_flag", F.lit(None).cast("string"))


def delta_window(spark: SparkSession, source_dir: str) -> DataFrame:
    """Header changes from ten minutes before the newest stored change onwards."""
    src = _src(spark, source_dir)
    return cdc.delta_window(src.doc_head_hist, src.doc_head)


DELTA_WINDOW_SQL = f"SELECT {HIST_COLS} FROM doc_head_hist WHERE change_ts >= {BOUND_SQL}"


def latest_per_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest logged version of every header key."""
    return cdc.latest_per_key(_src(spark, source_dir).doc_head_hist, KEYS)


LATEST_PER_KEY_SQL = f"""
SELECT {HIST_COLS} FROM doc_head_hist
QUALIFY row_number() OVER (PARTITION BY client, doc_no ORDER BY change_ts DESC, change_seq DESC) = 1
"""


def upsert_sql(change_filter: str, delete_flags: tuple[str, ...] = ()) -> str:
    """Plain SQL of a header upsert: applied changes replace or add rows."""
    deleted = ""
    if delete_flags:
        flags = ", ".join(f"'{f}'" for f in delete_flags)
        deleted = f" WHERE dml_flag IS NULL OR dml_flag NOT IN ({flags})"
    return f"""
WITH t AS (SELECT {HEAD_COLS}, CAST(NULL AS VARCHAR) AS dml_flag FROM doc_head),
w AS (SELECT {HIST_COLS} FROM doc_head_hist WHERE {change_filter}
      QUALIFY row_number() OVER (PARTITION BY client, doc_no ORDER BY change_ts DESC, change_seq DESC) = 1),
applied AS (SELECT w.* FROM w LEFT JOIN t ON t.client = w.client AND t.doc_no = w.doc_no
            WHERE t.doc_no IS NULL OR t.change_ts IS NULL OR w.change_ts >= t.change_ts)
SELECT {HEAD_COLS}, dml_flag FROM t
WHERE NOT EXISTS (SELECT 1 FROM applied a WHERE a.client = t.client AND a.doc_no = t.doc_no)
UNION ALL
SELECT {HEAD_COLS}, dml_flag FROM applied{deleted}
"""


BATCH_START = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)
BATCH_END = dt.datetime(2026, 10, 2, tzinfo=dt.timezone.utc)


def delta_upsert_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the header changes of 2026-10-01 (UTC) into the landed headers."""
    src = _src(spark, source_dir)
    ts = F.col("change_ts")
    batch = src.doc_head_hist.filter((ts >= utc_literal(BATCH_START)) & (ts < utc_literal(BATCH_END)))
    return cdc.delta_upsert(_target(src), batch, KEYS)


DELTA_UPSERT_BATCH_SQL = upsert_sql("change_ts >= TIMESTAMPTZ '2026-10-01 00:00:00+00' "
                                    "AND change_ts < TIMESTAMPTZ '2026-10-02 00:00:00+00'")


def delta_upsert_hard_delete(spark: SparkSession, source_dir: str) -> DataFrame:
    """Header delta whose applied deletes ('D') remove the key."""
    src = _src(spark, source_dir)
    changes = cdc.delta_window(src.doc_head_hist, src.doc_head)
    return cdc.delta_upsert(_target(src), changes, KEYS, delete_flags=("D",))


DELTA_UPSERT_HARD_DELETE_SQL = upsert_sql(f"change_ts >= {BOUND_SQL}", ("D",))


def delta_outcome_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys a header delta run would insert, update, leave stale or leave untouched."""
    src = _src(spark, source_dir)
    changes = cdc.delta_window(src.doc_head_hist, src.doc_head)
    return cdc.delta_outcome_counts(src.doc_head, changes, KEYS)


DELTA_OUTCOME_SUMMARY_SQL = f"""
WITH w AS (SELECT client, doc_no, change_ts FROM doc_head_hist WHERE change_ts >= {BOUND_SQL}
           QUALIFY row_number() OVER (PARTITION BY client, doc_no ORDER BY change_ts DESC, change_seq DESC) = 1),
j AS (SELECT CASE WHEN w.doc_no IS NULL THEN 'untouched' WHEN t.doc_no IS NULL THEN 'insert'
                  WHEN w.change_ts >= t.change_ts THEN 'update' ELSE 'stale' END AS outcome
      FROM (SELECT client, doc_no, change_ts FROM doc_head) t
      FULL OUTER JOIN w ON t.client = w.client AND t.doc_no = w.doc_no)
SELECT outcome, count(*) AS keys FROM j GROUP BY outcome
"""


def late_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Versions newer than the stored row but stamped before the read bound."""
    src = _src(spark, source_dir)
    bound = cdc.read_bound_micros(src.doc_head)
    return (cdc.late_changes(src.doc_head, src.doc_head_hist, KEYS, bound)
            .select("change_seq", "client", "doc_no", "change_ts", "dml_flag", "stored_change_ts"))


LATE_CHANGES_SQL = f"""
SELECT DISTINCT h.change_seq, h.client, h.doc_no, h.change_ts, h.dml_flag, t.change_ts AS stored_change_ts
FROM doc_head_hist h JOIN doc_head t ON t.client = h.client AND t.doc_no = h.doc_no
WHERE h.change_ts < {BOUND_SQL} AND h.change_ts > t.change_ts
"""


def delta_load_head(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the headers with a NULL flag, then merge the changes of the
    ten-minute look-back window."""
    src = _src(spark, source_dir)
    zone = specs.landing(spark)
    loads.land(zone, _target(src), specs.HEAD)
    name = loads.delta_load(zone, src.doc_head_hist, specs.HEAD)
    return zone.table(name)


DELTA_LOAD_HEAD_SQL = upsert_sql(f"change_ts >= {BOUND_SQL}")

SNAPSHOT_INSTANT = dt.datetime(2025, 12, 31, 23, 59, 59, 999999, tzinfo=dt.timezone.utc)


def snapshot_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headers as they stood at the end of 2025, rebuilt from the change log:
    newest version up to the instant, deleted keys left out."""
    hist = _src(spark, source_dir).doc_head_hist
    upto = hist.filter(F.col("change_ts") <= utc_literal(SNAPSHOT_INSTANT))
    return cdc.latest_per_key(upto, KEYS).filter(~F.col("dml_flag").eqNullSafe("D"))


SNAPSHOT_AS_OF_SQL = f"""
SELECT {HIST_COLS} FROM (
  SELECT * FROM doc_head_hist WHERE change_ts <= TIMESTAMPTZ '2025-12-31 23:59:59.999999+00'
  QUALIFY row_number() OVER (PARTITION BY client, doc_no ORDER BY change_ts DESC, change_seq DESC) = 1)
WHERE dml_flag IS NULL OR dml_flag <> 'D'
"""


def soft_deleted_docs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Header keys whose newest version is a delete: when, by whom, and how many
    distinct versions the log holds for them."""
    hist = _src(spark, source_dir).doc_head_hist
    latest = (cdc.latest_per_key(hist, KEYS).filter(F.col("dml_flag") == "D")
              .select(*KEYS, F.col("change_ts").alias("deleted_at"), F.col("changed_by").alias("deleted_by")))
    versions = hist.groupBy(*KEYS).agg(F.count_distinct("change_seq").alias("in_log_versions"))
    return latest.join(versions, KEYS, "inner")


SOFT_DELETED_DOCS_SQL = """
WITH l AS (SELECT * FROM doc_head_hist
           QUALIFY row_number() OVER (PARTITION BY client, doc_no ORDER BY change_ts DESC, change_seq DESC) = 1),
v AS (SELECT client, doc_no, count(DISTINCT change_seq) AS in_log_versions FROM doc_head_hist GROUP BY 1, 2)
SELECT l.client, l.doc_no, l.change_ts AS deleted_at, l.changed_by AS deleted_by, v.in_log_versions
FROM l JOIN v ON l.client = v.client AND l.doc_no = v.doc_no WHERE l.dml_flag = 'D'
"""


def duplicate_change_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change-log rows stored more than once (replayed batches)."""
    hist = _src(spark, source_dir).doc_head_hist
    # Copies are identical, so grouping by their key columns too changes no
    # group and keeps the aggregate hash-based.
    return (hist.groupBy("change_seq", "client", "doc_no").agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


DUPLICATE_CHANGE_ROWS_SQL = """
SELECT change_seq, min(client) AS client, min(doc_no) AS doc_no, count(*) AS copies
FROM doc_head_hist GROUP BY change_seq HAVING count(*) > 1
"""

TOP_KEYS = 10


def hottest_changed_docs(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten header keys with the most distinct logged changes."""
    hist = _src(spark, source_dir).doc_head_hist
    per_key = hist.groupBy(*KEYS).agg(F.count_distinct("change_seq").alias("changes"),
                                      F.min("change_ts").alias("first_change_ts"),
                                      F.max("change_ts").alias("last_change_ts"))
    order = [F.col("changes").desc(), F.col("client").asc(), F.col("doc_no").asc()]
    top = per_key.orderBy(*order).limit(TOP_KEYS)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      *KEYS, "changes", "first_change_ts", "last_change_ts")


HOTTEST_CHANGED_DOCS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY changes DESC, client, doc_no) AS INTEGER) AS rank,
       client, doc_no, changes, first_change_ts, last_change_ts
FROM (SELECT client, doc_no, count(DISTINCT change_seq) AS changes, min(change_ts) AS first_change_ts,
             max(change_ts) AS last_change_ts FROM doc_head_hist GROUP BY 1, 2)
ORDER BY changes DESC, client, doc_no LIMIT {TOP_KEYS}
"""


def versions_per_doc_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many header keys have 1, 2, 3, ... distinct logged versions."""
    hist = _src(spark, source_dir).doc_head_hist
    per_key = hist.groupBy(*KEYS).agg(F.count_distinct("change_seq").alias("versions"))
    return per_key.groupBy("versions").agg(F.count(F.lit(1)).alias("keys"))


VERSIONS_PER_DOC_HISTOGRAM_SQL = """
SELECT versions, count(*) AS keys FROM
  (SELECT client, doc_no, count(DISTINCT change_seq) AS versions FROM doc_head_hist GROUP BY 1, 2)
GROUP BY versions
"""


def distinct_changes(hist: DataFrame) -> DataFrame:
    """One row per change_seq.  Rows sharing a change_seq are exact copies, so a
    plain ``distinct`` over the projected columns (which include change_seq) is
    the same thing and runs as a hash aggregate; copies collapse map-side
    before the shuffle."""
    if "change_seq" not in hist.columns:
        raise ValueError("distinct_changes needs change_seq among the columns")
    return hist.distinct()


def change_volume_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct header changes and changed keys per UTC month and change flag."""
    hist = distinct_changes(_src(spark, source_dir).doc_head_hist.select("change_seq", "client", "doc_no",
                                                                         "change_ts", "dml_flag"))
    return (hist.groupBy(utc_month(F.col("change_ts")).alias("month"), "dml_flag")
            .agg(F.count(F.lit(1)).alias("changes"), F.count_distinct("client", "doc_no").alias("keys")))


CHANGE_VOLUME_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', change_ts AT TIME ZONE 'UTC') AS DATE) AS month, dml_flag,
       count(*) AS changes, count(DISTINCT (client, doc_no)) AS keys
FROM (SELECT DISTINCT ON (change_seq) * FROM doc_head_hist)
GROUP BY 1, 2
"""


def snapshot_log_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per client, how the header snapshot and the change log agree: keys in
    each, keys only in one, and for keys in both whether the newest logged
    change equals, is newer than, or is older than the snapshot's version;
    with the newest change time on each side."""
    src = _src(spark, source_dir)
    logged = src.doc_head_hist.groupBy(*KEYS).agg(F.max("change_ts").alias("log_ts"))
    snap = src.doc_head.select(*KEYS, F.col("change_ts").alias("snap_ts"))
    j = snap.join(logged, KEYS, "full_outer")
    in_snap, in_log = F.col("snap_ts").isNotNull(), F.col("log_ts").isNotNull()
    both = in_snap & in_log
    return (j.groupBy("client").agg(
        F.count_if(in_snap).alias("snapshot_keys"), F.count_if(in_log).alias("logged_keys"),
        F.count_if(in_snap & ~in_log).alias("snapshot_only"), F.count_if(in_log & ~in_snap).alias("log_only"),
        F.count_if(both & (F.col("log_ts") == F.col("snap_ts"))).alias("in_sync"),
        F.count_if(both & (F.col("log_ts") > F.col("snap_ts"))).alias("log_ahead"),
        F.count_if(both & (F.col("log_ts") < F.col("snap_ts"))).alias("snapshot_ahead"),
        F.max("snap_ts").alias("newest_snapshot_ts"), F.max("log_ts").alias("newest_log_ts")))


SNAPSHOT_LOG_RECONCILIATION_SQL = """
WITH l AS (SELECT client, doc_no, max(change_ts) AS log_ts FROM doc_head_hist GROUP BY 1, 2),
s AS (SELECT client, doc_no, change_ts AS snap_ts FROM doc_head),
j AS (SELECT coalesce(s.client, l.client) AS client, s.snap_ts, l.log_ts
      FROM s FULL OUTER JOIN l ON s.client = l.client AND s.doc_no = l.doc_no)
SELECT client,
       count(*) FILTER (WHERE snap_ts IS NOT NULL) AS snapshot_keys,
       count(*) FILTER (WHERE log_ts IS NOT NULL) AS logged_keys,
       count(*) FILTER (WHERE snap_ts IS NOT NULL AND log_ts IS NULL) AS snapshot_only,
       count(*) FILTER (WHERE log_ts IS NOT NULL AND snap_ts IS NULL) AS log_only,
       count(*) FILTER (WHERE log_ts = snap_ts) AS in_sync,
       count(*) FILTER (WHERE log_ts > snap_ts) AS log_ahead,
       count(*) FILTER (WHERE log_ts < snap_ts) AS snapshot_ahead,
       max(snap_ts) AS newest_snapshot_ts, max(log_ts) AS newest_log_ts
FROM j GROUP BY client
"""
