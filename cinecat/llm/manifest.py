"""A Merkle manifest of a dataset: one root digest, and a proof for every row.

Rows are the leaves of one tree per group, in order; consecutive nodes are hashed together,
level by level. The groups' roots are the leaves of one more tree, whose root stands for
the dataset. A row's proof lists what stands beside it on the way to the root, so anyone who
has the root can check one row without the others.

A row's rank in its group, written in digits, says where it stands in the tree. Grouping the
lowest digit away makes each run of rows one struct that holds its children, the next digit
nests these structs again, and a block of bounded size remains, in one shuffle. The blocks'
digests are the leaves of the next tier, a thousandth of the rows. On the way back, each
block learns its own path, and opening its nested structs yields its rows' proofs; rows are
never joined with nodes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinecat.llm.common import numbered, stored

#: Levels of the tree that one digit covers, and digits of a block: 2 ** 10 rows when nodes pair up.
DIGIT_LEVELS, BLOCK_DIGITS = 5, 2


def digest(*parts: str | Column) -> Column:
    """Lowercase hex SHA-256 of the joined parts."""
    return F.sha2(F.concat(*parts), 256)


def leaf(*columns: str | Column) -> Column:
    """Digest of a row's values, each with its length in bytes, so that no two rows read alike."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return digest(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values))


def fold(node: str | Column, proof: str | Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, F.col(node) if isinstance(node, str) else node,
                       lambda below, step: digest(step["before"], below, step["after"]))


def _layers(hashes: Column, levels: Column, fanout: int) -> Column:
    """The hashes of a run of nodes, and of all levels above it up to its own node."""
    def above(layers: Column, _: Column) -> Column:
        below = F.element_at(layers, -1)
        runs = F.sequence(F.lit(0), F.floor((F.size(below) - 1) / fanout).cast("int"))
        return F.concat(layers, F.array(F.transform(runs, lambda i: F.sha2(
            F.array_join(F.slice(below, i * fanout + 1, F.lit(fanout)), ""), 256))))

    steps = F.slice(F.sequence(F.lit(1), F.lit(DIGIT_LEVELS)), F.lit(1), levels)
    return F.aggregate(steps, F.array(hashes), above)


def _steps(layers: Column, digit: Column, fanout: int) -> Column:
    """What stands before and after a node in its run, level by level."""
    def step(layer: Column, level: Column) -> Column:
        at = F.floor(digit / F.pow(F.lit(fanout), level)).cast("int")
        place = at % fanout
        return F.struct(
            F.array_join(F.slice(layer, at - place + 1, place), "").alias("before"),
            F.array_join(F.slice(layer, at + 2, fanout - 1 - place), "").alias("after"))

    return F.transform(F.slice(layers, F.lit(1), F.size(layers) - 1), step)


def _nested(nodes: DataFrame, fanout: int) -> DataFrame:
    """Group the digits of a block away; each struct holds its children and their layers."""
    base = fanout ** DIGIT_LEVELS
    digits = [f"digit{i}" for i in range(BLOCK_DIGITS)]
    rows = nodes.select(
        "tree", "levels", F.floor(F.col("rank") / base ** BLOCK_DIGITS).alias("block"), "hash", "item",
        *(F.floor(F.col("rank") / base ** i % base).cast("int").alias(d) for i, d in enumerate(digits)),
    ).repartition("tree", "block")
    for i, digit in enumerate(digits):
        here = F.greatest(F.lit(0), F.least(F.lit(DIGIT_LEVELS), F.col("levels") - i * DIGIT_LEVELS))
        rows = (
            rows.groupBy("tree", "levels", "block", *digits[i + 1:])
            .agg(F.sort_array(F.collect_list(F.struct(F.col(digit).alias("digit"), "hash", "item"))).alias("run"))
            .withColumn("layers", _layers(F.col("run.hash"), here, fanout))
            .select("tree", "levels", "block", *digits[i + 1:], F.element_at(F.element_at("layers", -1), 1).alias("hash"),
                    F.struct("layers", F.transform("run", lambda r: F.struct(r["digit"], r["item"])).alias("run")).alias("item")))
    return rows


def _tiers(nodes: DataFrame, fanout: int) -> list[DataFrame]:
    """Nested blocks of the nodes, then blocks of these blocks, until each tree is one block."""
    height = F.length(F.conv((F.col("size") - 1).cast("string"), 10, fanout))
    nodes = nodes.withColumn("levels", F.when(F.col("size") > 1, height).otherwise(0))
    tiers = []
    while True:
        tiers.append(stored(_nested(nodes, fanout), "manifest-blocks"))
        if not tiers[-1].agg(F.max("block")).head()[0]:
            return tiers
        nodes = tiers[-1].select("tree", F.col("block").alias("rank"), "hash", F.lit(None).alias("item"), (
            F.col("levels") - DIGIT_LEVELS * BLOCK_DIGITS).alias("levels"))


def _opened(tiers: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """Unfold the tiers from the top; tops gives each tree's path above its own root."""
    paths = tops.withColumn("rank", F.lit(0).cast("long"))
    base = fanout ** DIGIT_LEVELS
    for blocks in reversed(tiers):
        above = paths.select(F.col("tree").alias("of"), "rank", "path", "roots")
        rows = blocks.join(above, F.col("tree").eqNullSafe(F.col("of")) & (F.col("block") == F.col("rank"))).select(
            "tree", F.col("block").alias("rank"), "path", "roots", "item", "hash")
        for _ in range(BLOCK_DIGITS):
            rows = rows.select("tree", "rank", "path", "roots", F.col("item.layers").alias("layers"), F.explode("item.run").alias("node")).select(
                "tree", (F.col("rank") * base + F.col("node.digit")).alias("rank"),
                F.concat(_steps(F.col("layers"), F.col("node.digit"), fanout), "path").alias("path"), "roots",
                F.col("node.item").alias("item"), F.element_at(F.element_at("layers", 1), F.col("node.digit") + 1).alias("hash"))
        paths = rows
    return paths


def merkle_manifest(rows: DataFrame, row_digest: Column, group: str, order: str, keep: list[Column] | None = None,
                    fanout: int = 2) -> DataFrame:
    """Digests and proofs of all rows: order and keep columns, leaf, subroot, root, proof.

    Leaves are ordered by the order column, NULL first, then by digest, so equal rows are
    leaves of their own. NULL is a group like any other and comes first. Every `fanout`
    consecutive nodes are hashed together, the last run of a level with fewer, until one is
    left; a lone leaf is its group's subroot. proof lists (before, after), the digests beside
    the node on each level, from the leaf up. An empty table gives no rows. keep holds small
    columns to carry along: they, but not the rows' other columns, are shuffled.
    """
    leaves = rows.select(F.col(group).alias("tree"), row_digest.alias("hash"), F.struct(F.col(order).alias("by"), *(keep or [])).alias("item"))
    tiers = _tiers(numbered(leaves, [F.col("item.by").asc_nulls_first(), F.col("hash")], "tree"), fanout)
    subroots = tiers[-1].select(F.lit(0).alias("tree"), "hash", F.struct(F.col("tree").alias("by")).alias("item"))
    top = _tiers(numbered(subroots, [F.col("item.by").asc_nulls_first()], "tree"), fanout)
    root = top[-1].select("tree", F.array().cast("array<struct<before:string,after:string>>").alias("path"), F.struct(
        F.col("hash").alias("root")).alias("roots"))
    groups = _opened(top, root, fanout).select(
        F.col("item.by").alias("tree"), "path", F.struct(F.col("hash").alias("subroot"), F.col("roots.root")).alias("roots"))
    kept = [f"item.{name}" for name in leaves.schema["item"].dataType.names[1:]]
    return _opened(tiers, groups, fanout).select(
        F.col("item.by").alias(order), *kept, F.col("hash").alias("leaf"), "roots.subroot", "roots.root", F.col("path").alias("proof"))
