"""Files that deviate from the declared columns, wherever they lie."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

from ferry.plans.ingest import ingest_files
from ferry.sinks import LandingZone
from ferry.sources import SchemaMismatch, files, read_declared

SCHEMA = T.StructType([T.StructField("k", T.LongType()), T.StructField("at", T.TimestampType()), T.StructField("v", T.DecimalType(15, 2))])


@pytest.mark.parametrize("other", ["v", "at", "more"])
@pytest.mark.parametrize("name", ["a", "z"])
def test_one_deviating_file_is_rejected(spark, name, other):
    folder = tempfile.mkdtemp(prefix="files-", dir="/tmp")
    sound = spark.range(3).selectExpr("id k", "current_timestamp() at", "CAST(id AS decimal(15,2)) v").toArrow()
    for i in range(5):
        pq.write_table(sound, f"{folder}/m{i}.parquet", use_deprecated_int96_timestamps=i == 3)
    assert read_declared(spark, folder, SCHEMA).count() == 15
    wrong = {"v": sound.drop_columns("v"), "at": sound.set_column(1, "at", pa.array(["x"] * 3)), "more": sound.append_column("more", pa.array([1] * 3))}[other]
    pq.write_table(wrong, f"{folder}/{name}.parquet")
    with pytest.raises(SchemaMismatch, match=f"{other}|m0"):
        read_declared(spark, folder, SCHEMA)


def test_corrected_files_are_loaded_once(spark):
    folder, zone = tempfile.mkdtemp(prefix="files-", dir="/tmp"), LandingZone.for_session(spark, "ingest_tests")
    rows = spark.range(3).selectExpr("id k", "current_timestamp() at", "CAST(id AS decimal(15,2)) v").toArrow()
    pq.write_table(rows, f"{folder}/a.parquet")
    pq.write_table(rows.drop_columns("at"), f"{folder}/b.parquet")
    pq.write_table(rows.slice(0, 0), f"{folder}/c.parquet")
    load = lambda: sorted((os.path.basename(r.path), r.status, r.deviations, r.file_rows, r.loaded_rows)
                          for r in ingest_files(zone, folder, SCHEMA, "changes").collect())
    want = [("a.parquet", "loaded", [], 3, 3), ("b.parquet", "quarantined", ["at"], 3, 0), ("c.parquet", "loaded", [], 0, 0)]
    assert load() == want and load() == want
    pq.write_table(rows, f"{folder}/b.parquet")
    assert load()[1] == ("b.parquet", "loaded", [], 3, 3) and zone.table("changes").count() == 6


def test_files_only_spark_can_open_are_read_through_it(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="files-", dir="/tmp")
    spark.range(4).write.parquet(f"{folder}/x.parquet")
    content = spark.read.format("binaryFile").load(f"{folder}/x.parquet/*.parquet").select("path", "content").toPandas()
    assert sum(r.file_rows for batch in files._read(iter([content])) for r in batch.itertuples()) == 4
    unknown = next(files._read(iter([content[["path"]].assign(path="store-of-spark://x/y.parquet")])))
    assert unknown["columns"].isna().all()
