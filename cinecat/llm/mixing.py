"""Mix sources to target weights.

Every document gets a hash-random key. Within a source, documents are laid out by ranges of
that key, and a prefix sum of their sizes runs over the whole source: totals per key range
are summed first, then the documents inside each range. The mix takes documents in key
order until the source's budget is used up, starting over when the budget is larger than
the source, and cuts exactly at the budget. No source is ever gathered in one task: a key
range holds about as many documents of a hot source as of any other.

Everything is DataFrame functions, so the whole job stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinecat.llm.common import WORD, stored

#: Key ranges per source at least; larger inputs get more, so that a range stays small.
MIN_RANGES = 1024
ROWS_PER_RANGE = 1 << 16


def word_count(text: str | Column) -> Column:
    """Number of words, 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], max_epochs: int) -> DataFrame:
    """Budget of each source from (source, source_size), one row per source.

    Sources in code-point order, NULL last, take the weights in turn and share the total
    size. A source's target stops at max_epochs times its size; what it can't take is shared
    again by weight among the others. The level at which nothing is left over is found
    directly: in order of cap per weight, a source is capped while its cap lies below its
    share of what the sources before it left.
    """
    in_order = Window.orderBy(F.col("source").isNull(), "source")
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), "idx").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("idx") % len(weights) + 1).cast("int"))
    shares = (
        sizes.withColumn("idx", F.row_number().over(in_order) - 1)
        .withColumn("weight", weight.cast("double"))
        .withColumn("cap", F.col("source_size").cast("double") * max_epochs)
        .withColumn("left", F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(by_cap), F.lit(0.0)))
        .withColumn("among", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(by_cap), F.lit(0.0)))
        .withColumn("level", F.col("left") / F.col("among"))
    )
    open_ = F.col("cap") > F.col("weight") * F.col("level")
    first_open = F.min(F.when(open_, F.struct(F.col("cap") / F.col("weight"), "idx", "level"))).over(everything)
    level = F.coalesce(first_open["level"], F.lit(0.0))
    return shares.select("idx", "source", "source_size", F.least("cap", F.col("weight") * level).alias("target"))


def mix_sources(docs: DataFrame, size: Column, weights: tuple[int, ...] = (1, 2, 3), max_epochs: int = 3,
                seed: int = 17) -> DataFrame:
    """How much of each document the mix takes; size is measured by the given expression.

    Returns one row per input row: doc_id, source, size, source_size, target (the source's)
    and taken: the size taken from the document, repeats counted. Taken sizes add up to the
    rounded target of each source. A document may be taken partly at the cut, and never more
    than max_epochs times. NULL sources form a source of their own; rows without size take
    nothing; repeated rows count as documents of their own; an empty input gives no rows.
    Other columns of docs play no part. The outcome depends on doc_id, source and size only,
    so it is the same in every run and for every partitioning.
    """
    sized = stored(docs.select("doc_id", "source", size.cast("long").alias("size")), "mixing-sizes")
    totals = stored(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n")),
                    "mixing-totals")
    rows = totals.agg(F.sum("n")).first()[0] or 0
    ranges = max(MIN_RANGES, 1 << (rows // ROWS_PER_RANGE).bit_length())
    targets = stored(source_targets(totals.select("source", "source_size"), weights, max_epochs), "mixing-targets")

    # Key ranges are equal spans of the hash: its upper bits.
    keyed = (
        sized.join(targets.select("idx", "source"), sized["source"].eqNullSafe(targets["source"]))
        .select("doc_id", "idx", "size", F.xxhash64(F.lit(seed), "doc_id", "size").alias("key"))
        .withColumn("span", F.shiftrightunsigned("key", 64 - (ranges.bit_length() - 1)))
    )
    earlier = Window.partitionBy("idx").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = keyed.groupBy("idx", "span").agg(F.sum("size").alias("span_size")).select(
        "idx", "span", F.coalesce(F.sum("span_size").over(earlier), F.lit(0)).alias("span_start"))
    inside = Window.partitionBy("idx", "span").orderBy("key", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, -1)
    placed = keyed.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(spans, ["idx", "span"])

    budget = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - whole * F.col("source_size")
    before = F.col("span_start") + F.col("inside")
    taken = whole * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - before))
    return placed.join(targets, "idx").select(
        "doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_epochs: int = 3) -> DataFrame:
    """The documents of the mix, sized in words, with the columns of docs.

    A document taken several times appears as several rows. Documents stay whole: the one at
    the cut of its source is kept in full. Documents without words are never taken.
    Rows are told apart by source and a hash of doc_id and text, so a source keeps to its
    budget even if documents have no ids; rows equal in all three get the same number of copies.
    """
    name = F.xxhash64("doc_id", "text")
    mix = mix_sources(docs.withColumn("doc_id", name), word_count("text"), weights, max_epochs).filter("taken > 0")
    copies = mix.groupBy(F.col("doc_id").alias("_name"), F.col("source").alias("_source")).agg(
        F.max(F.ceil(F.col("taken") / F.col("size"))).cast("int").alias("_copies"))
    same = (name == F.col("_name")) & docs["source"].eqNullSafe(copies["_source"])
    return docs.join(copies, same).withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(
        *[docs[c] for c in docs.columns])
