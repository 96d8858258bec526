"""Read one huge snapshot file with many tasks.

A snapshot is a single JSON array, which a JSON reader can only follow from its start. But a
JSON string holds no raw line break, so every line starts outside of strings and the brackets
it opens can be counted by themselves. Their running total tells where a line lies between
two records. The text is cut there, and each piece is parsed alone. Spark reads the file in
blocks; a record across two of them is put together again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinecat.functions.order import checkpointed
from cinecat.schema import RECORD_FIELDS
from cinecat.sources.snapshots import allow_repeated_keys, is_object, parsed_array, record_field

#: Pieces whose running totals one task adds up.
RUN = 4096


def _with_totals_before(rows: DataFrame, group: str, order: str, **totals: str) -> DataFrame:
    """Add running totals, each named for its column, over all rows before by group and order.

    Only one row per group passes through a single task.
    """
    within = Window.partitionBy(group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    between = Window.orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    groups = rows.groupBy(F.col(group).alias("_group")).agg(*(F.sum(c).alias(f"_{name}") for name, c in totals.items()))
    groups = groups.select("_group", *(F.coalesce(F.sum(f"_{name}").over(between), F.lit(0)).alias(f"_{name}") for name in totals))
    sums = {name: F.coalesce(F.sum(c).over(within), F.lit(0)) + F.col(f"_{name}") for name, c in totals.items()}
    return rows.join(groups, F.col(group) == F.col("_group")).withColumns(sums).drop("_group", *(f"_{name}" for name in totals))


def _count(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """The file's text cut between records: piece (from 0) and text."""
    bare = F.regexp_replace(F.regexp_replace("value", r"\\.", ""), '"[^"]*"', "")
    lines = spark.read.text(path).select(
        "value", F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("line"),
        (_count(bare, "[{") - _count(bare, "]}")).alias("opened"))
    lines = _with_totals_before(lines, "block", "line", depth="opened")
    lines = lines.withColumn("ends", (F.col("depth") + F.col("opened") == 1).cast("int"))
    lines = _with_totals_before(lines, "block", "line", piece="ends")
    in_order = F.sort_array(F.collect_list(F.struct("block", "line", "value")))
    return lines.groupBy("piece").agg(F.array_join(in_order["value"], "\n").alias("text"))


def _trim(text: str) -> Column:
    return F.trim(F.col(text), F.lit(" \t\r\n"))


def read_large_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Records of the snapshot file at path, strictly parsed, seq being the array position.

    Gives what read_movies gives for the same text, and raises ValueError unless the whole
    file is one JSON array. A file without line breaks is read by one task.
    """
    allow_repeated_keys(spark)
    pieces = checkpointed(_pieces(spark, path).withColumn("text", _trim("text")))
    last = pieces.agg(F.max("piece")).first()[0]
    first_piece, last_piece = F.col("piece") == 0, F.col("piece") == last
    # The array's own brackets go, then the commas between this piece and its neighbours.
    inner = pieces.withColumn("framed", (~first_piece | F.col("text").startswith("[")) & (~last_piece | F.col("text").endswith("]")))
    inner = inner.withColumn("text", F.when(first_piece, F.expr("substring(text, 2)")).otherwise(F.col("text")))
    inner = inner.withColumn("text", F.when(last_piece, F.expr("left(text, length(text) - 1)")).otherwise(F.col("text")))
    inner = inner.withColumn("text", _trim("text")).withColumn("lead", F.col("text").startswith(",").cast("int"))
    inner = inner.withColumn("text", F.expr("substring(text, 1 + lead)")).withColumn("trail", F.col("text").endswith(",").cast("int"))
    inner = inner.withColumn("text", F.concat(F.lit("["), F.expr("left(text, length(text) - trail)"), F.lit("]")))
    inner = inner.withColumn("items", F.size(parsed_array("text")))
    commas = F.col("lead") + F.greatest(F.col("items") - 1, F.lit(0)) + F.col("trail")
    counted = checkpointed(inner.select(
        "piece", "text", "framed", "lead", "items", commas.alias("commas"), F.floor(F.col("piece") / RUN).alias("run")))
    placed = _with_totals_before(counted, "run", "piece", items_before="items", commas_before="commas")
    # Each record has as many commas before it as records.
    apart = (F.col("items") == 0) | (F.col("commas_before") + F.col("lead") == F.col("items_before"))
    right, records, between = placed.agg(
        F.every(F.col("framed") & F.col("items").isNotNull() & apart), F.sum("items"), F.sum("commas")).first()
    if not right or between != max(records - 1, 0):
        raise ValueError(f"not a valid JSON array: {path}")
    elements = placed.select("items_before", F.posexplode(parsed_array("text")).alias("at", "e"))
    record = F.when(is_object(F.col("e")), F.col("e")).otherwise(F.raise_error(F.lit("snapshot element is not an object")))
    elements = elements.select((F.col("items_before") + F.col("at")).cast("long").alias("seq"), record.alias("e"))
    return elements.select("seq", *(record_field(F.col("e"), name, strict=True) for name in RECORD_FIELDS))
