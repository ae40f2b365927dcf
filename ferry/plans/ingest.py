"""Loading change files as they are delivered, each only if it has the declared columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.sinks import LandingZone
from ferry.sources.files import deviations, stored_columns

LOADED, QUARANTINED = "loaded", "quarantined"
SOURCE_FILE = "source_file"


def _same_form(path: Column) -> Column:
    """Paths as Spark's readers name them differ in the slashes after the scheme."""
    return F.regexp_replace(path, "^([a-z0-9]+):/+", "$1:/")


def ingest_files(zone: LandingZone, folder: str, schema: T.StructType, table: str) -> DataFrame:
    """Append every file of ``folder`` that has exactly the columns of ``schema`` to ``table``, unchanged.

    Files with a missing, further or differently typed column are quarantined: they stay where they are, none of their rows is
    loaded, and ``<table>_files`` tells what deviates.  Files loaded earlier are not loaded again, so a run can be
    repeated after a stop or when files arrive or are corrected.  Landed rows name their file.
    Returns path, status, deviations (an array), file_rows and loaded_rows for every file.
    """
    spark, verdicts = zone.spark, f"{table}_files"
    files = stored_columns(spark, folder).select(_same_form(F.col("path")).alias("path"), "file_rows",
                                                 deviations(F.col("columns"), schema).alias("deviations"))
    zone.write(files, verdicts)
    if not zone.exists(table):
        zone.append(spark.createDataFrame([], schema).withColumn(SOURCE_FILE, F.lit("")), table)
    done = zone.table(table).select(F.col(SOURCE_FILE).alias("path")).distinct()
    sound = zone.table(verdicts).where((F.size("deviations") == 0) & (F.col("file_rows") > 0))
    paths = [r["path"] for r in sound.join(done, "path", "left_anti").select("path").collect()]
    if paths:
        rows = spark.read.schema(schema).parquet(*paths)
        zone.append(rows.select(*schema.fieldNames(), _same_form(F.col("_metadata.file_path")).alias(SOURCE_FILE)), table)
    landed = zone.table(table).groupBy(F.col(SOURCE_FILE).alias("path")).agg(F.count("*").alias("loaded_rows"))
    status = F.when(F.size("deviations") == 0, LOADED).otherwise(QUARANTINED)
    return (zone.table(verdicts).join(landed, "path", "left")
            .select("path", status.alias("status"), "deviations", "file_rows", F.coalesce("loaded_rows", F.lit(0)).alias("loaded_rows")))
