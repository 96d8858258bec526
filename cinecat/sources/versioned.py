"""Atomic replacement of Parquet tables by numbered versions.

A root folder holds versions v=1, v=2, ...; each version holds one or more named tables
and becomes visible only when its _committed marker has been written, after every table
in it. Readers take the newest committed version, so they never see a half-written state,
and tables committed together (a catalog and its ledger) always change together. Older
versions stay until an operator removes them.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_VERSION = re.compile(r"^v=(\d+)$")
_MARKER = "_committed"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _listed(spark: SparkSession, root: str) -> list[tuple[int, bool]]:
    fs, hroot = _fs(spark, root)
    if not fs.exists(hroot):
        return []
    out = []
    for status in fs.listStatus(hroot):
        m = _VERSION.match(status.getPath().getName())
        if m:
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), f"{_MARKER}/_SUCCESS")
            out.append((int(m.group(1)), bool(fs.exists(marker))))
    return sorted(out)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in a folder."""
    fs, folder = _fs(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(folder) if s.isDirectory()]


def current_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest committed version, or None."""
    done = [n for n, ok in _listed(spark, root) if ok]
    return f"{root.rstrip('/')}/v={done[-1]}" if done else None


def current_path(spark: SparkSession, root: str, name: str = "data") -> str | None:
    version = current_version(spark, root)
    return f"{version}/{name}" if version else None


def read_current(spark: SparkSession, root: str, schema: StructType, name: str = "data") -> DataFrame:
    """The named table of the newest committed version, or an empty table with the schema."""
    path = current_path(spark, root, name)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def commit_tables(tables: dict[str, DataFrame], root: str) -> str:
    """Write the tables as the next version under root; return the version folder."""
    spark = next(iter(tables.values())).sparkSession
    taken = [n for n, _ in _listed(spark, root)]
    version = f"{root.rstrip('/')}/v={max(taken + [0]) + 1}"
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{version}/{name}")
    spark.createDataFrame([], "committed boolean").write.mode("errorifexists").parquet(f"{version}/{_MARKER}")
    return version


def commit(df: DataFrame, root: str) -> str:
    """Write df as the single table of the next version; return the table's path."""
    return f"{commit_tables({'data': df}, root)}/data"


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder this job wrote to its final name (atomic on HDFS-like file systems).

    An existing target is never touched: the job's own folder is removed and an error raised.
    """
    fs, src = _fs(spark, source)
    dst = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if fs.exists(dst):
        remove_own(spark, source)
        raise FileExistsError(f"{target} exists already")
    if not fs.rename(src, dst):
        raise RuntimeError(f"could not rename {source} to {target}")


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a staging folder the current job created itself."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
