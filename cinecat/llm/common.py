"""Helpers shared by the text operators: batch sizes, stored intermediate tables, words."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cinecat.functions.order import stored
from cinecat.session import python_stages

#: Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def numbered(rows: DataFrame, order: list[Column], by: str | None = None) -> DataFrame:
    """Add rank, each row's place from 0 in a total order, and size, the number of rows.

    With by, both are counted within each value of that column. Spark sorts the rows by
    range; a row's rank is its place in its partition plus the rows before that partition.
    The sorted rows are stored, so a repeated task sees the same ones.
    """
    grouping = [] if by is None else [F.col(by).asc_nulls_first()]
    laid = stored(rows.orderBy(*grouping, *order).withColumns(
        {"_part": F.spark_partition_id(), "_place": F.monotonically_increasing_id()}), "numbered")
    if by is None:
        # One number for each partition.
        parts = sorted(laid.groupBy("_part").agg(F.min("_place"), F.count("*")).collect())
        ends = list(accumulate(n for _, _, n in parts))
        shifts = [0] * (parts[-1][0] + 1 if parts else 1)
        for (part, first, n), end in zip(parts, ends, strict=True):
            shifts[part] = end - n - first
        return laid.select(*rows.columns, (F.col("_place") + F.get(F.lit(shifts).cast("array<long>"), F.col("_part"))).alias("rank"),
                           F.lit(ends[-1] if ends else 0).cast("long").alias("size"))
    whole = Window.partitionBy("_group")
    earlier = whole.orderBy("_in").rowsBetween(Window.unboundedPreceding, -1)
    parts = laid.groupBy(F.col(by).alias("_group"), F.col("_part").alias("_in")).agg(F.min("_place").alias("_first"), F.count("*").alias("_n"))
    parts = parts.select("_group", "_in", F.sum("_n").over(whole).alias("size"),
                         (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    return laid.join(parts, F.col(by).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_in"))).select(
        *rows.columns, (F.col("_place") + F.col("_shift")).alias("rank"), "size")


def sampled(rows: DataFrame, key: Column, size: int) -> DataFrame:
    """At most size rows, those with the smallest keys; key is a 64-bit hash.

    A bound on the key leaves few more rows than asked for before they are sorted, so the task
    that puts them in order gets a share of the sample from each part of the table.
    """
    share = min(1.0, 1.2 * size / max(rows.count(), 1))
    return rows.filter(key <= min(int(2**64 * share) - 2**63, 2**63 - 1)).orderBy(key).limit(size)


def schema_with(df: DataFrame, **columns: str) -> StructType:
    """The schema of df with more columns behind, given by name and type."""
    out = StructType(list(df.schema.fields))
    for name, kind in columns.items():
        out.add(name, kind)
    return out


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def lean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same batches; memory of earlier ones goes back to the system.

    Arrow keeps freed memory for later use, so without this each worker of an executor would
    hold on to the most it ever needed, also while it waits for other stages.
    """
    for batch in batches:
        yield batch
        del batch
        pa.default_memory_pool().release_unused()


def text_batches(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Each batch with its texts as Python strings; NULL texts become empty."""
    for batch in lean(batches):
        yield batch, [t or "" for t in batch.column(column).to_pylist()]


def starts_of(lengths: np.ndarray) -> np.ndarray:
    """Offsets of consecutive runs: [0, l0, l0+l1, ...], one more than there are runs."""
    out = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=out[1:])
    return out


def gather_runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of the runs [start, start + length) laid end to end."""
    offsets = starts_of(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
