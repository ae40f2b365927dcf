"""Landed tables: staged writes, swaps with one backup, added columns.

Parquet tables take no row-level DELETE or MERGE, and a table cannot be
overwritten while a plan still reads it.  Every change of a landed table
therefore goes through a staging table and two renames (``swap_in``):

1. if a stopped run left no live table but a staging table, promote it;
2. write the new content to ``<table>_reload``;
3. drop the old backup ``<table>_dpl_old``, rename live to backup;
4. rename staging to live.

Each step leaves a state the next run completes, so a live table always
results and no rows are lost.  The renames are not atomic: for a moment
between them the live name is missing.  A writer that fails (an executor
lost beyond its task retries) leaves the live table untouched.

A partitioned table can instead take a change of some partitions only
(``replace_partitions``): the new content of those partitions is written to
staging and marked ready, then copied over them with a dynamic partition
overwrite, and staging is dropped.  A run stopped after the mark is completed
by the next one (the copy is idempotent); one stopped before it left the live
table untouched.  The cost is that of the touched partitions, not the table.

A table's newest change time is kept as a table property (its high-water
mark): a swap promotes a staging table without one and a partition
replacement clears it first, so a mark is only ever present for the content
it was recorded on.

Tables that depend on each other can be replaced together (``replace_together``): once
all are staged, the set is marked, and any later write completes it first.  One writer per landed table at a time: staging names are
per table, not per run.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ferry.session import checkpoint_root
from ferry.sinks.versions import VersionedCopy

STAGING_SUFFIX = "_reload"
BACKUP_SUFFIX = "_dpl_old"
# Table property set on a partition staging table once it is completely written.
READY_PROPERTY = "ferry.staging.ready"
_TRACK_PARTITIONS = "spark.sql.hive.manageFilesourcePartitions"
# Names the tables of a purge whose survivors are all staged.
REPLACED_TOGETHER = "purge_ready"
# Table property holding a landed table's newest change time, per column.
WATERMARK_PREFIX = "ferry.high_water_mark."


class LandingZone:
    """The database that holds the landed tables of one system (or the views of
    one consumer).  Tables are managed Parquet tables in the session catalog."""

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = spark
        self.database = database
        self._partitions: dict[str, list[str]] = {}
        if not spark.catalog.databaseExists(database):
            loc = f" LOCATION '{location}'" if location else ""
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{loc}")

    @classmethod
    def for_session(cls, spark: SparkSession, database: str) -> LandingZone:
        """Use ``database`` if the catalog has it; otherwise create it in the
        warehouse under a folder named for this application, so two applications
        sharing a warehouse with a session-scoped catalog never collide."""
        if spark.catalog.databaseExists(database):
            return cls(spark, database)
        app = re.sub(r"[^A-Za-z0-9]+", "-", spark.sparkContext.applicationId)
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        return cls(spark, database, f"{warehouse}/{database}-{app}.db")

    # Names and state ------------------------------------------------------------------------

    def qualified(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.qualified(table))

    def tables(self) -> list:
        return self.spark.catalog.listTables(self.database)

    @property
    def location(self) -> str:
        return self.spark.catalog.getDatabase(self.database).locationUri

    def checkpoint_location(self, name: str) -> str:
        """A checkpoint folder tied to this database and a stream name, under the
        cluster's shared checkpoint folder."""
        tag = self.location.rstrip("/").rsplit("/", 1)[-1]
        return f"{checkpoint_root(self.spark)}/{tag}/{name}"

    # Writes ---------------------------------------------------------------------------------

    def write(self, df: DataFrame, table: str, partition_by: list[str] | None = None,
              bucket_by: tuple[int, list[str]] | None = None) -> None:
        """Replace ``table`` with ``df`` in one job (commit protocol: a failed job
        leaves no partial table behind a successful one).  A partitioned write
        is rebalanced first, so a hot partition value is split over several
        tasks instead of landing in one.

        ``bucket_by`` (number and columns) also stores the partitions in buckets, so joins on these columns read the table
        without a shuffle.  Its rows must come dealt by them (``repartition``) and are written as they come."""
        if partition_by and not bucket_by:
            df = df.hint("rebalance", *partition_by)
        writer = df.write.format("parquet").mode("overwrite")
        self._partitions[table] = list(partition_by or [])
        if not partition_by:
            writer.saveAsTable(self.qualified(table))
            return
        # Stored with the table: an INSERT OVERWRITE into it replaces only the
        # partitions it writes, whatever the session setting.
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
        if bucket_by:
            writer = writer.bucketBy(bucket_by[0], *bucket_by[1])
        # The partitions live in the folder layout rather than as catalogue
        # entries, so renaming the table (a swap) carries them along.  The
        # catalogue setting is switched for this one statement only.
        before = self.spark.conf.get(_TRACK_PARTITIONS, None)
        self.spark.conf.set(_TRACK_PARTITIONS, "false")
        try:
            writer.saveAsTable(self.qualified(table))
        finally:
            if before is None:
                self.spark.conf.unset(_TRACK_PARTITIONS)
            else:
                self.spark.conf.set(_TRACK_PARTITIONS, before)

    def partition_columns(self, table: str) -> list[str]:
        """Partition columns of a table (remembered for tables this zone wrote)."""
        if table not in self._partitions:
            self._partitions[table] = [c.name for c in self.spark.catalog.listColumns(f"{self.database}.{table}")
                                       if c.isPartition]
        return list(self._partitions[table])

    def bucket_count(self, table: str) -> int | None:
        """How many buckets a table is stored in; None for a table without."""
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(table)}").where("col_name = 'Num Buckets'").collect()
        return int(rows[0]["data_type"]) if rows else None

    def append(self, df: DataFrame, table: str) -> None:
        df.write.format("parquet").mode("append").saveAsTable(self.qualified(table))

    def drop(self, table: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(table)}")
        self._partitions.pop(table, None)

    def rename(self, src: str, dst: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.qualified(src)} RENAME TO {self.qualified(dst)}")
        self._partitions.pop(dst, None)
        if src in self._partitions:
            self._partitions[dst] = self._partitions.pop(src)

    def recover(self, table: str) -> None:
        """Finish a swap that stopped after the live table was renamed away, or
        a partition replacement that stopped after its staging was complete."""
        staging = table + STAGING_SUFFIX
        if not self.exists(staging):
            return
        if not self.exists(table):
            self.rename(staging, table)
        elif self._ready(staging):
            self._copy_partitions(table)

    def _ready(self, table: str) -> bool:
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(table)}").collect()
        return any(r["key"] == READY_PROPERTY and r["value"] == "true" for r in rows)

    def _copy_partitions(self, table: str) -> None:
        staging = table + STAGING_SUFFIX
        cols = self.table(table).columns
        (self.table(staging).select(*cols).write.option("partitionOverwriteMode", "dynamic")
         .insertInto(self.qualified(table), overwrite=True))
        self.drop(staging)

    def replace_partitions(self, df: DataFrame, table: str, bucket_by: tuple[int, list[str]] | None = None) -> None:
        """Overwrite the partitions of ``table`` for which ``df`` has rows with
        exactly those rows; every other partition stays.  ``df`` may read
        ``table``: it is staged first, which also cuts its lineage.  ``bucket_by`` is that of ``write``."""
        self.finish_together()
        self.recover(table)
        parts = self.partition_columns(table)
        if not parts:
            raise ValueError(f"{table} is not partitioned")
        self.forget_high_water_mark(table)
        staging = table + STAGING_SUFFIX
        self.write(df.select(*self.table(table).columns), staging, parts, bucket_by)
        self.spark.sql(f"ALTER TABLE {self.qualified(staging)} SET TBLPROPERTIES ('{READY_PROPERTY}' = 'true')")
        self._copy_partitions(table)

    def empty_partition(self, table: str, value: str) -> None:
        """Remove every row of one partition of a table with one text partition column; the others stay."""
        (column,) = self.partition_columns(table)
        types = {f.name: f.dataType.simpleString() for f in self.table(table).schema.fields if f.name != column}
        nothing = ", ".join(f"CAST(NULL AS {kind}) AS `{name}`" for name, kind in types.items())
        self.forget_high_water_mark(table)
        self.spark.sql(f"INSERT OVERWRITE TABLE {self.qualified(table)} PARTITION (`{column}` = :value) SELECT {nothing} WHERE false", {"value": value})

    def swap_in(self, df: DataFrame, table: str, keep_backup: bool = True,
                partition_by: list[str] | None = None, bucket_by: tuple[int, list[str]] | None = None) -> None:
        """Load ``df`` into staging, keep the live table as the only backup, and
        promote staging to live.  ``df`` may read the live table."""
        self.finish_together()
        self.recover(table)
        staging, backup = table + STAGING_SUFFIX, table + BACKUP_SUFFIX
        self.write(df, staging, partition_by, bucket_by)
        self.drop(backup)
        if self.exists(table):
            if keep_backup:
                self.rename(table, backup)
            else:
                self.drop(table)
        self.rename(staging, table)

    def replace_together(self, tables: dict[str, DataFrame], copies: dict[str, Callable[[], DataFrame]] | None = None) -> None:
        """Replace several tables, without backups, and governed copies made from them.

        Every new content is staged before any table is replaced, so each may read all of them as they were; copies are made
        from what is staged (``staged``).  A stop before the set is complete changes nothing; after it, the next write finishes
        the set.  Views switch to their new copies before the tables behind them are replaced.
        """
        self.finish_together()
        for table in tables:
            self.recover(table)
        for table, df in tables.items():
            self.write(df, table + STAGING_SUFFIX)
        slots = {copy: VersionedCopy(self, copy).stage(derive()) for copy, derive in (copies or {}).items()}
        rows = [*slots.items(), *((t, None) for t in tables)]
        self.swap_in(self.spark.createDataFrame(rows, "table_name string, version string"), REPLACED_TOGETHER, keep_backup=False)
        self.finish_together()

    def staged(self, table: str) -> DataFrame:
        return self.table(table + STAGING_SUFFIX)

    def finish_together(self) -> None:
        """Complete a set of replacements that stopped after all its tables were staged."""
        if not self.exists(REPLACED_TOGETHER):
            return
        rows = self.table(REPLACED_TOGETHER).collect()
        for row in rows:
            if row["version"]:
                copy = VersionedCopy(self, row["table_name"])
                copy.switch(row["version"])
                copy.drop_previous()
        for row in rows:
            table = row["table_name"]
            if not row["version"] and self.exists(table + STAGING_SUFFIX):
                self.drop(table + BACKUP_SUFFIX)
                self.drop(table)
                self.rename(table + STAGING_SUFFIX, table)
        self.drop(REPLACED_TOGETHER)

    def add_column_if_missing(self, table: str, column: str, sql_type: str = "STRING") -> bool:
        """Add a nullable column in place when the table lacks it; existing rows
        read NULL.  Returns whether a column was added (so reruns are no-ops)."""
        self.finish_together()
        if column in self.table(table).columns:
            return False
        self.spark.sql(f"ALTER TABLE {self.qualified(table)} ADD COLUMNS (`{column}` {sql_type})")
        return True

    # High-water marks ---------------------------------------------------------------------

    def property(self, table: str, key: str) -> str | None:
        for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(table)}").collect():
            if r["key"] == key:
                return r["value"]
        return None

    def high_water_mark(self, table: str, column: str) -> tuple[bool, int | None]:
        """``(known, micros)``: the newest ``column`` value (epoch microseconds)
        recorded for ``table``; ``micros`` is None for an empty table.

        The mark is a property of the table itself, so a swap (whose new table
        carries no mark) or a partition replacement (which clears it first)
        leaves it unknown until the writer records the new one.  A delta run
        reads it instead of scanning the landed table.
        """
        if not self.exists(table):
            return False, None
        value = self.property(table, f"{WATERMARK_PREFIX}{column}")
        if value is None:
            return False, None
        return True, (None if value == "" else int(value))

    def record_high_water_mark(self, table: str, column: str, micros: int | None) -> None:
        """Record the newest ``column`` value of ``table`` after it was written.
        Marks are only raised after the data is in place, so a stop in between
        leaves no mark or an older one: the next run reads more changes, never
        fewer."""
        value = "" if micros is None else str(int(micros))
        self.spark.sql(f"ALTER TABLE {self.qualified(table)} SET TBLPROPERTIES "
                       f"('{WATERMARK_PREFIX}{column}' = '{value}')")

    def forget_high_water_mark(self, table: str) -> None:
        """Clear every mark of a table about to change (before the change)."""
        if not self.exists(table):
            return
        keys = [r["key"] for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(table)}").collect()
                if r["key"].startswith(WATERMARK_PREFIX)]
        if keys:
            quoted = ", ".join(f"'{k}'" for k in keys)
            self.spark.sql(f"ALTER TABLE {self.qualified(table)} UNSET TBLPROPERTIES IF EXISTS ({quoted})")
