"""Publishing the governed views of system PR1 to the ``sales_analytics``
consumer namespace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.operators import reports, timezones
from ferry.plans import loads, publish
from ferry.plans.orders import governance, specs
from ferry.plans.orders.timezone import DIM_TABLE
from ferry.sinks import LandingZone

REQUESTED_TABLES = ("doc_head", "doc_item", "sys_users", "user_org")
# The published snapshot has a database of its own: publishing must not undo the deltas and purges of the landed tables.
SNAPSHOT_DATABASE = "pr1_snapshot"
CATALOG_SCHEMA = ("system string, table_name string, column_name string, column_id int, not_required string, "
                  "is_key string, policy int")


def column_catalog(spark: SparkSession) -> DataFrame:
    """The column policy catalogue of the replicated order tables, from their specs."""
    rows = []
    for table, cols in (("doc_head", specs.HEAD_VIEW_COLUMNS), ("doc_item", specs.ITEM_VIEW_COLUMNS)):
        for c in cols:
            rows.append((specs.SYSTEM, table, c.name, c.position, None if c.required else "X",
                         "X" if c.is_key else None, c.policy))
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


def land_and_govern(spark: SparkSession, source_dir: str, zone: LandingZone) -> None:
    """Land the requested tables, then store the governed views of the landed
    order tables and the timezone dimension next to them."""
    src = specs.source(spark, source_dir)
    loads.land(zone, specs.with_load_columns(src.doc_head), specs.HEAD)
    zone.swap_in(specs.with_load_columns(src.doc_item), "doc_item_pr1")
    zone.swap_in(src.sys_users.withColumn("load_ts", specs.load_ts()), "sys_users_pr1")
    zone.swap_in(src.user_org.withColumn("load_ts", specs.load_ts()), "user_org_pr1")
    heads = zone.table(specs.HEAD.landed_name)
    items = zone.table("doc_item_pr1")
    for frame, landed, table in ((governance.redacted_view_head_frame, heads, "doc_head_pr1_perf"),
                                 (governance.anonymized_view_head_frame, heads, "doc_head_pr1_anon"),
                                 (governance.redacted_view_item_frame, items, "doc_item_pr1_perf"),
                                 (governance.anonymized_view_item_frame, items, "doc_item_pr1_anon")):
        zone.swap_in(frame(src, landed), table, keep_backup=False)
    zone.swap_in(timezones.tz_dimension(src.sys_users, src.client_tz, specs.zone_rules(src)), DIM_TABLE,
                 keep_backup=False)


def publish_use_case(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land, govern and publish the tables requested by ``sales_analytics``;
    views the namespace no longer grants are dropped.  Returns the manifest."""
    zone = LandingZone.for_session(spark, SNAPSHOT_DATABASE)
    land_and_govern(spark, source_dir, zone)
    return publish_governed(spark, zone).orderBy(F.col("view_name"))


def publish_governed(spark: SparkSession, zone: LandingZone) -> DataFrame:
    """Give ``sales_analytics`` views on the governed copies in ``zone`` of the tables it requested."""
    consumer = LandingZone.for_session(spark, specs.CONSUMER)
    requests = spark.createDataFrame([(specs.CONSUMER, specs.SYSTEM, t) for t in REQUESTED_TABLES],
                                     "use_case string, system string, table_name string")
    inventory = spark.createDataFrame([(t.name,) for t in zone.tables() if not t.isTemporary],
                                      "landed_name string")
    systems = spark.createDataFrame([(specs.SYSTEM, 1, 1)], "system string, delta_load int, timezone int")
    sensitive = reports.sensitive_tables(column_catalog(spark))
    manifest = publish.plan_manifest(requests, inventory, sensitive, systems, specs.CONSUMER,
                                     specs.IDENTITY_TABLES)
    return publish.publish_views(spark, consumer, manifest, {specs.SYSTEM: zone})
