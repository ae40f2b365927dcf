"""Tables of a folder, intermediate results in shared storage, free column names."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ferry.session import checkpoint_root


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One Parquet table of the folder."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    This cuts the lineage (a lost executor costs a read, not a recomputation)
    and gives later joins exact sizes.  The folder is new for every call and is
    removed when the application ends.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    df.write.parquet(path)
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted
