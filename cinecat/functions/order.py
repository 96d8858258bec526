"""Ordering helpers: packed order keys, global ranks and size-checked broadcasts.

First-occurrence tie-breaks need the smallest (seq, pos) of a group. A struct minimum
plans as a sort-based aggregate; packing both numbers into one DECIMAL(38,0) keeps the
aggregate hash-based with a map-side combine, which also absorbs hot keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinecat.functions.text import col_of

_POS_BITS = 2**31
_KEY = "decimal(38,0)"


def pack_order(major: str | Column, minor: str | Column) -> Column:
    """An exact DECIMAL(38,0) key ordering (major, minor) lexicographically.

    major is a non-negative long and minor a non-negative int below 2^31, so the key stays
    below 2^94 and fits 38 digits.
    """
    return (col_of(major).cast(_KEY) * F.lit(_POS_BITS).cast(_KEY) + col_of(minor).cast(_KEY)).cast(_KEY)


def unpack_major(key: str | Column) -> Column:
    return F.floor(col_of(key) / F.lit(_POS_BITS)).cast("long")


def unpack_minor(key: str | Column) -> Column:
    return (col_of(key) % F.lit(_POS_BITS)).cast("int")


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialize df in the shared checkpoint folder and cut its lineage."""
    from cinecat.session import work_root

    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write df as a table in the shared work folder and read it back.

    This cuts lineage and computes df once; a lost executor costs no recomputation.
    """
    from cinecat.session import run_dir

    path = run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ranked(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Number rows 1..N by a total order without moving all rows into one task.

    Rows are range-partitioned and sorted by Spark; each partition numbers its rows and
    adds the row counts of all earlier partitions. The sorted layout is checkpointed so both
    passes see identical partitions even if a stage is recomputed. The order must be total
    (unique), so the rank equals the row number.
    """
    laid_out = checkpointed(
        df.orderBy(*order).select(
            "*",
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias("_mono"),
        )
    )
    counts = laid_out.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: small by construction, so broadcasting it is safe.
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local_index = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    cols = [c for c in df.columns]
    return laid_out.join(F.broadcast(offsets), "_part").select(
        *cols, (F.col("_offset") + local_index + 1).cast("int").alias(name)
    )


def broadcast_if_small(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Hint a broadcast only after counting the side; otherwise leave the join to Spark.

    Use for configuration-sized tables (feeds, vocabularies). Larger inputs fall back to a
    shuffled join chosen by the planner and adaptive execution.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


_LONG_SPAN = 2**64
_LONG_OFFSET = 2**63


def pack_long_pair(major: str | Column, minor: str | Column) -> Column:
    """An exact DECIMAL(38,0) key ordering two longs (major, minor) lexicographically.

    minor is shifted into [0, 2^64); major must stay within +-2^60, which holds for
    microsecond timestamps, so the key stays below 10^38.
    """
    shifted = col_of(minor).cast(_KEY) + F.lit(str(_LONG_OFFSET)).cast(_KEY)
    return (col_of(major).cast(_KEY) * F.lit(str(_LONG_SPAN)).cast(_KEY) + shifted).cast(_KEY)

