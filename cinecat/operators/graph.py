"""Connected components by alternating star contraction.

Each round points every node's larger neighbours, then its smaller ones, at the smallest
node it knows. The graph shrinks towards one star per component, around its smallest
member, in a number of rounds that grows with the logarithm of the graph and not with its
diameter. The loop ends only when a round changes nothing, so labels are always final.
Lineage is cut every round with a table in the shared folder.

genre_components applies this to genres listed together by some record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinecat.functions.order import checkpointed
from cinecat.operators.genres import genre_vocabulary


def _signature(edges: DataFrame) -> tuple:
    """Equal for equal edge sets: their number and two sums of hashes."""
    key = F.xxhash64("node", "to")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.shiftright(key, 32)), F.sum(key.bitwiseAND(0xFFFFFFFF))).first())


def component_roots(edges: DataFrame) -> DataFrame:
    """The smallest reachable node of each node: (node, to), without the smallest nodes themselves.

    edges has two columns of one orderable type; direction, repeats and loops don't matter,
    and rows with a NULL end are ignored.
    """
    a, b = (F.col(c) for c in edges.columns)
    stars = checkpointed(
        edges.filter(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).distinct())
    before, now = None, _signature(stars)
    while now != before:
        both = stars.union(stars.select("to", "node"))
        least = both.groupBy("node").agg(F.min("to").alias("low"))
        larger = (
            both.join(least, "node").filter("to > node")
            .select(F.col("to").alias("node"), F.least("node", "low").alias("to")).distinct()
        )
        root = larger.groupBy("node").agg(F.min("to").alias("low"))
        smaller = larger.join(root, "node").filter("to > low").select(F.col("to").alias("node"), F.col("low").alias("to"))
        stars = checkpointed(smaller.union(root.select("node", F.col("low").alias("to"))).distinct())
        before, now = now, _signature(stars)
    return stars


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node of its component; returns (node, label)."""
    roots = component_roots(edges)
    return nodes.join(roots, "node", "left").select("node", F.coalesce("to", "node").alias("label"))


def genre_edges(records: DataFrame) -> DataFrame:
    """Edges that connect all genres of a record: its first genre with each other one."""
    listed = F.filter("genres", lambda g: g.isNotNull())
    return records.select(F.get(listed, F.lit(0)).alias("src"), F.explode(listed).alias("dst")).filter("src != dst").distinct()


def genre_components(records: DataFrame) -> DataFrame:
    """Per genre: its component (smallest member by code point) and the component size."""
    nodes = genre_vocabulary(records).select(F.col("genre").alias("node"))
    labels = connected_components(nodes, genre_edges(records))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("genre"), F.col("label").alias("component"), F.col("size").cast("long")
    )
