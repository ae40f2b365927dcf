"""Readers for snapshot and change sources.

``extract_scan`` reads a source with its declared schema and refuses files
whose columns or types differ, instead of silently reading NULLs.  Parquet
sources are read lazily so Catalyst pushes filters and projections into the
scan; JDBC sources are read in parallel slices with a fixed fetch size.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.sources.files import deviations, stored_columns
from ferry.sources.schemas import DECLARED

# Rows per round trip when a change source is fetched over JDBC.
CHANGE_FETCH_SIZE = 2000


class SchemaMismatch(ValueError):
    """A stored source does not have the declared columns and types."""


def check_schema(actual: T.StructType, declared: T.StructType, what: str) -> None:
    """Raise ``SchemaMismatch`` unless names, order and types agree (nullability aside)."""
    got = [(f.name, f.dataType) for f in actual.fields]
    want = [(f.name, f.dataType) for f in declared.fields]
    if got != want:
        raise SchemaMismatch(
            f"{what}: stored schema {[(n, t.simpleString()) for n, t in got]} differs from "
            f"declared {[(n, t.simpleString()) for n, t in want]}")


@dataclass(frozen=True)
class SourceSpec:
    """Where a source lives and how to read it.

    ``fmt`` is ``parquet`` (``path``) or ``jdbc`` (``options`` with url and
    dbtable).  ``fetch_size`` sets the JDBC rows per round trip; for files the
    scan's columnar batches are sized by the session, and neither changes the
    rows read.  ``partition_column``/``bounds``/``num_partitions`` split a JDBC
    read into parallel range queries.
    """

    name: str
    schema: T.StructType
    path: str | None = None
    fmt: str = "parquet"
    options: dict = field(default_factory=dict)
    fetch_size: int | None = None
    partition_column: str | None = None
    bounds: tuple | None = None
    num_partitions: int | None = None


def extract_scan(spark: SparkSession, source: SourceSpec) -> DataFrame:
    """Read one source table with its declared schema."""
    if source.fmt == "jdbc":
        reader = spark.read.format("jdbc").options(**source.options)
        if source.fetch_size:
            reader = reader.option("fetchsize", str(source.fetch_size))
        if source.partition_column:
            lo, hi = source.bounds
            reader = (reader.option("partitionColumn", source.partition_column)
                      .option("lowerBound", str(lo)).option("upperBound", str(hi))
                      .option("numPartitions", str(source.num_partitions or 1)))
        df = reader.load()
        check_schema(df.schema, source.schema, source.name)
        return df
    df = spark.read.options(**source.options).format(source.fmt).load(source.path)
    check_schema(df.schema, source.schema, source.name)
    # Spark took the schema of one file; if there are more, each has to agree.
    if source.fmt == "parquet" and len(df.inputFiles()) > 1:
        wrong = deviations(F.col("columns"), source.schema)
        found = stored_columns(spark, source.path).select("path", wrong.alias("wrong")).where(F.size("wrong") > 0).first()
        if found:
            raise SchemaMismatch(f"{source.name}: columns {found['wrong']} of {found['path']} differ from those declared")
    return df


def read_declared(spark: SparkSession, path: str, schema: T.StructType, name: str = "") -> DataFrame:
    """Parquet read with the schema check of ``extract_scan``."""
    return extract_scan(spark, SourceSpec(name or path, schema, path=path))


class SourceFolder:
    """The source tables of one system, stored as ``<folder>/<table>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._tables: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def spec(self, name: str, fetch_size: int | None = None) -> SourceSpec:
        return SourceSpec(name, DECLARED[name], path=self.path(name), fetch_size=fetch_size)

    def table(self, name: str) -> DataFrame:
        """The checked table, read once per folder object (a job that uses a
        table twice checks its schema once)."""
        if name not in self._tables:
            self._tables[name] = extract_scan(self.spark, self.spec(name))
        return self._tables[name]

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """The table as a file stream: its one file, or every file of its folder, new ones included."""
        return read_change_stream(self.spark, f"{self.folder}/{name}[.]parquet", DECLARED[name], max_files_per_trigger)

    def __getattr__(self, name: str) -> DataFrame:
        if name in DECLARED:
            return self.table(name)
        raise AttributeError(name)


def read_change_stream(spark: SparkSession, path: str, schema: T.StructType,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the parquet files that the glob pattern ``path`` names, or that lie in folders it names.

    The declared schema is required (a stream never infers one).  Each micro
    batch takes at most ``max_files_per_trigger`` new files.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
