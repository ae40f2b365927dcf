"""Publishing governed views to a consumer namespace, and retracting old ones.

The manifest is computed with Spark from the requests, the inventory of
landed tables and the sensitive-table report; it holds one row per view, so
collecting it to issue DDL is bounded by the number of tables, not by data.
Views are ``SELECT *`` over stored governed tables: a persistent view cannot
refer to a temporary one, and ``SELECT *`` views keep the columns they had
when created.  Views are a publishing mechanism, not access control.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.sinks import LandingZone

MANIFEST_SCHEMA = "view_name string, base string, table_name string"


def plan_manifest(requests: DataFrame, inventory: DataFrame, sensitive: DataFrame, systems: DataFrame,
                  use_case: str, identity_tables: Sequence[str], timezone_view: str = "tz_dim_{system}") -> DataFrame:
    """View rows for one use case: ``<table>_<system>_perf`` for each requested,
    landed, non-identity table; ``<table>_<system>_anon`` when the table is
    sensitive; the timezone dimension of each requested timezone-enabled system.

    ``requests``: use_case, system, table_name.  ``inventory``: landed_name.
    ``sensitive``: system, table_name.  ``systems``: system, timezone (1 = on).
    Returns view_name, base, table_name, system, source_table.
    """
    req = (requests.filter(F.col("use_case") == use_case)
           .filter(~F.col("table_name").isin(list(identity_tables)))
           .select("system", "table_name").distinct()
           .withColumn("landed_name", F.lower(F.concat_ws("_", "table_name", "system"))))
    inv = inventory.select(F.lower(F.col("landed_name")).alias("landed_name")).distinct()
    landed = req.join(inv, ["landed_name"], "left_semi")
    perf = landed.select(F.concat(F.col("landed_name"), F.lit("_perf")).alias("view_name"),
                         F.lit("redacted").alias("base"), "table_name", "system",
                         F.concat(F.col("landed_name"), F.lit("_perf")).alias("source_table"))
    anon = (landed.join(sensitive.select("system", "table_name").distinct(), ["system", "table_name"], "left_semi")
            .select(F.concat(F.col("landed_name"), F.lit("_anon")).alias("view_name"),
                    F.lit("anonymized").alias("base"), "table_name", "system",
                    F.concat(F.col("landed_name"), F.lit("_anon")).alias("source_table")))
    tz_systems = (requests.filter(F.col("use_case") == use_case).select("system").distinct()
                  .join(systems.filter(F.col("timezone") == 1).select("system"), ["system"], "left_semi"))
    prefix, suffix = timezone_view.split("{system}")
    tz = tz_systems.select(
        F.concat(F.lit(prefix), F.lower(F.col("system")), F.lit(suffix)).alias("view_name"),
        F.lit("timezone").alias("base"), F.lit(None).cast("string").alias("table_name"), "system",
        F.concat(F.lit(prefix), F.lower(F.col("system")), F.lit(suffix)).alias("source_table"))
    return perf.unionByName(anon).unionByName(tz)


def publish_views(spark: SparkSession, consumer: LandingZone, manifest: DataFrame,
                  sources: dict[str, LandingZone]) -> DataFrame:
    """Create or replace each manifest view in the consumer namespace, then drop
    the namespace's other views (its tables stay).  ``sources`` maps a system to
    the zone holding its governed tables.  Returns view_name, base, table_name."""
    rows = manifest.collect()
    for r in rows:
        src = sources[r["system"]].qualified(r["source_table"])
        spark.sql(f"CREATE OR REPLACE VIEW {consumer.qualified(r['view_name'])} AS SELECT * FROM {src}")
    retract_views(spark, consumer, [r["view_name"] for r in rows])
    return spark.createDataFrame([(r["view_name"], r["base"], r["table_name"]) for r in rows], MANIFEST_SCHEMA)


def retract_views(spark: SparkSession, consumer: LandingZone, keep: Sequence[str]) -> list[str]:
    """Drop the consumer's views that are not in ``keep``; never drop a table."""
    keep_set = {k.lower() for k in keep}
    dropped = []
    for t in consumer.tables():
        if (t.tableType or "").upper() == "VIEW" and not t.isTemporary and t.name.lower() not in keep_set:
            spark.sql(f"DROP VIEW IF EXISTS {consumer.qualified(t.name)}")
            dropped.append(t.name)
    return dropped
