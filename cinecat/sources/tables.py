"""Batch and streaming readers for the catalog tables.

Tables are Parquet, one file or folder per table under a base directory. Readers use the
fixed schemas, so no inference pass runs and column pruning and filter pushdown reach the
scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cinecat.schema import TABLE_SCHEMAS


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table under base with its fixed schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))


def read_stream(spark: SparkSession, folder: str, name: str, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table's files in folder as a stream; files landing later join later batches.

    glob restricts the files taken from folder, e.g. "fetched_pages.parquet" to stream one
    table's file out of a folder holding several tables.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def stream_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Stream the table stored as base/<name>.parquet, a folder of files or a single one.

    Files that land in the folder later join later batches.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(base, name))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(path) and files.getFileStatus(path).isDirectory():
        return read_stream(spark, table_path(base, name), name)
    return read_stream(spark, base, name, glob=f"{name}.parquet")
