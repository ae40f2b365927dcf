"""Checks of the columns that each stored Parquet file really has.

Spark takes the schema of a folder from one file and reads columns that another file lacks as NULL.  Here a
Spark job reads the footer of every file, so one deviating file is found wherever it lies.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_type

SPARK_SCHEMA = b"org.apache.spark.sql.parquet.row.metadata"
FOOTER = "path string, file_rows long, columns map<string,string>"


def column_types(schema: T.StructType) -> dict[str, str]:
    return {f.name: f.dataType.simpleString() for f in schema.fields}


def footer(file: pq.ParquetFile) -> tuple[int, dict[str, str]]:
    """Rows of a file, and its columns with their Spark types."""
    stored = file.metadata.metadata or {}
    if SPARK_SCHEMA in stored:
        types = column_types(T.StructType.fromJson(json.loads(stored[SPARK_SCHEMA])))
    else:
        types = {f.name: from_arrow_type(f.type).simpleString() for f in file.schema_arrow}
        for i in range(file.metadata.num_columns):
            column = file.schema.column(i)
            if column.physical_type == "INT96":
                types[column.path] = "timestamp"
    return file.metadata.num_rows, types


def _read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for files in batches:
        rows = []
        for file in files.to_dict("records"):
            try:
                if "content" in file:
                    opened = pa.BufferReader(file["content"])
                else:
                    store, path = fs.FileSystem.from_uri(file["path"])
                    opened = store.open_input_file(path)
            except (pa.ArrowInvalid, OSError):
                rows.append((file["path"], None, None))
                continue
            with opened:
                rows.append((file["path"], *footer(pq.ParquetFile(opened))))
        yield pd.DataFrame(rows, columns=["path", "file_rows", "columns"])


def stored_columns(spark: SparkSession, path: str) -> DataFrame:
    """path, file_rows and columns (name to Spark type) of every Parquet file in ``path``, a file or a folder with any subfolders.

    Only footers are read, except in stores that nothing but Spark can open; there whole files are.
    """
    files = spark.read.format("binaryFile").options(recursiveFileLookup="true", pathGlobFilter="*.parquet").load(path)
    found = files.select("path").mapInPandas(_read, FOOTER)
    unread = found.where("columns IS NULL")
    if unread.isEmpty():
        return found
    return files.select("path", "content").mapInPandas(_read, FOOTER)


def deviations(columns: Column, declared: T.StructType) -> Column:
    """Names, in order, of the columns that are missing, not declared or of another type; an empty array if none is."""
    want = F.create_map(*[F.lit(x) for pair in column_types(declared).items() for x in pair])
    names = F.array_union(F.map_keys(columns), F.map_keys(want))
    return F.sort_array(F.filter(names, lambda n: ~columns[n].eqNullSafe(want[n])))
