"""Keyed tables in buckets, so that a merge rewrites only the buckets it touches.

Rows are dealt into a fixed number of buckets by a hash of their key, each bucket in a folder
of its own. A manifest names the current folder of every bucket, of one or more tables that
change together. A merge writes new folders for the buckets it changes and then commits a new
manifest, which is what readers see: all of a merge or nothing. Folders that no manifest
names any more stay until an operator removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cinecat.sources import versioned

_MANIFEST = "name string, bucket int, buckets int, path string"


def bucket_of(key: str | Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def manifest(spark: SparkSession, root: str) -> dict[tuple[str, int], tuple[int, str]]:
    """(table, bucket) -> (number of buckets, folder); one entry for each bucket of each table."""
    path = versioned.current_path(spark, f"{root}/manifest")
    rows = [] if path is None else spark.read.schema(_MANIFEST).parquet(path).collect()
    return {(r["name"], r["bucket"]): (r["buckets"], r["path"]) for r in rows}


def bucket_count(spark: SparkSession, root: str, default: int) -> int:
    """How many buckets the tables at root have, or default if they don't exist yet."""
    return next((buckets for buckets, _ in manifest(spark, root).values()), default)


def read_buckets(spark: SparkSession, root: str, name: str, schema: StructType, only: Collection[int] | None = None) -> DataFrame:
    """A table's rows, or those of some buckets; empty where nothing is stored."""
    paths = [path for (table, bucket), (_, path) in sorted(manifest(spark, root).items())
             if table == name and (only is None or bucket in only)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def replace_buckets(tables: dict[str, DataFrame], root: str, key: str, buckets: int) -> None:
    """Replace the buckets that the tables' rows fall into; all others keep their folders.

    Each table must hold all rows of every bucket that it has any row of. Choose the number
    of buckets so that one of them fits a task.
    """
    spark = next(iter(tables.values())).sparkSession
    current, folder = manifest(spark, root), f"{root}/data/{uuid.uuid4().hex}"
    for name, rows in tables.items():
        path = f"{folder}/{name}"
        rows.withColumn("_bucket", bucket_of(key, buckets)).repartition("_bucket").write.partitionBy("_bucket").parquet(path)
        written = [int(folder.split("=")[1]) for folder in versioned.subfolders(spark, path) if "=" in folder]
        current |= {(name, bucket): (buckets, f"{path}/_bucket={bucket}") for bucket in written}
    rows = [(name, bucket, *entry) for (name, bucket), entry in sorted(current.items())]
    versioned.commit(spark.createDataFrame(rows, _MANIFEST).coalesce(1), f"{root}/manifest")
