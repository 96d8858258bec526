"""Nearest neighbours by inner product, with an inverted multi-index.

Both halves of every vector are quantised on their own, so a few centroids a half give many
cells. A query ranks the centroids of each half by inner product and walks the pairs from the
best sum down with a heap, until their cells hold a set share of all vectors; these are then
scored exactly. The share is measured, not guessed: it is the smallest that finds the wanted
part of the true neighbours in a sample.

Equal vectors are searched once. Vectors are dealt by the centroid of their first half, and a
crowded centroid is split into blocks, so no task holds more than a block of vectors and a
block of queries at a time.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinecat.llm.common import python_stages, sampled, schema_with, stored

CENTROIDS = 64
#: Vectors that the centroids and the share to search are fitted on, and queries among them.
SAMPLE, SAMPLE_QUERIES = 20_000, 400
#: Part of the true neighbours to find.
RECALL = 0.95
#: Vectors, and queries, in one task's block.
BLOCK = 1 << 13


def k_means(rows: np.ndarray, k: int, rounds: int = 12, seed: int = 5) -> np.ndarray:
    """Centroids of rows; fewer rows than k are their own centroids."""
    rng = np.random.default_rng(seed)
    centroids = rows[rng.choice(len(rows), min(k, len(rows)), False)].copy()
    for _ in range(rounds):
        nearest = closest(rows, centroids)
        counts = np.bincount(nearest, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, rows)
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centroids


def closest(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids**2).sum(1) - 2 * rows @ centroids.T).argmin(1)


@dataclass
class MultiIndex:
    """Centroids of both halves, vectors per cell, and the share of vectors to search."""

    first: np.ndarray
    second: np.ndarray
    counts: np.ndarray
    share: float = 1.0

    @property
    def cut(self) -> int:
        return self.first.shape[1]

    def cells(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return closest(rows[:, :self.cut], self.first), closest(rows[:, self.cut:], self.second)

    def walk(self, query: np.ndarray) -> Iterator[tuple[int, int]]:
        """Filled cells from the largest sum of both halves' inner products down."""
        one, two = self.first @ query[:self.cut], self.second @ query[self.cut:]
        rank_one, rank_two = np.argsort(-one, kind="stable"), np.argsort(-two, kind="stable")
        one, two = (-one[rank_one]).tolist(), (-two[rank_two]).tolist()
        rank_one, rank_two, counts = rank_one.tolist(), rank_two.tolist(), self.counts
        heap = [(one[0] + two[0], 0, 0)]
        while heap:
            _, a, b = heapq.heappop(heap)
            # Each pair enters the heap once: along a row, and down the first column.
            if b + 1 < len(two):
                heapq.heappush(heap, (one[a] + two[b + 1], a, b + 1))
            if b == 0 and a + 1 < len(one):
                heapq.heappush(heap, (one[a + 1] + two[0], a + 1, 0))
            if counts[rank_one[a], rank_two[b]]:
                yield rank_one[a], rank_two[b]

    def search(self, query: np.ndarray, at_least: int) -> np.ndarray:
        """Which cells to search, until they hold the share of vectors and at_least of them."""
        wanted, found = max(self.share * self.counts.sum(), at_least), 0
        chosen = np.zeros(self.counts.shape, bool)
        for cell in self.walk(query):
            chosen[cell] = True
            found += self.counts[cell]
            if found >= wanted:
                break
        return chosen


def _top(scores: np.ndarray, k: int) -> np.ndarray:
    return np.argpartition(-scores, k - 1, axis=1)[:, :k] if k < scores.shape[1] else np.broadcast_to(
        np.arange(scores.shape[1]), scores.shape)


def fit(sample: np.ndarray, k: int, centroids: int = CENTROIDS, recall: float = RECALL) -> MultiIndex:
    """Centroids from a sample, and the share of it to search for the wanted recall."""
    cut = max(1, sample.shape[1] // 2)
    index = MultiIndex(k_means(sample[:, :cut], centroids), k_means(sample[:, cut:], centroids), np.zeros((0, 0)))
    one, two = index.cells(sample)
    index.counts = np.zeros((len(index.first), len(index.second)), np.int64)
    np.add.at(index.counts, (one, two), 1)
    ranks = []
    for query in sample[:SAMPLE_QUERIES]:
        order, before = np.full(index.counts.shape, len(sample)), 0
        for cell in index.walk(query):
            order[cell] = before
            before += index.counts[cell]
        ranks.append(order[one, two][_top((sample @ query)[None], k)[0]])
    index.share = float(min(1.0, (np.quantile(np.concatenate(ranks), recall) + 1) / len(sample)))
    return index


def usable(vector: str, size: int) -> Column:
    """Whether a vector has size finite components and is not zero."""
    number = F.transform(vector, lambda x: x.cast("double"))
    fine = F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) == size) & fine & F.exists(number, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    """The vectors of a column as rows of doubles."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The k vectors with the largest inner products of each query: query_id, rank, vec_id, score.

    vectors has vec_id and embedding; is_query tells which rows are queries, over those two
    columns. A query is no neighbour of itself. Ties go to the smaller vec_id. Vectors that
    are NULL or zero, hold NULL or non-finite components, or have another length than most
    take no part; a row without a vec_id takes no part either, and repeated rows count once.
    Fewer than k other vectors are all returned.
    """
    spark = vectors.sparkSession
    python_stages(spark)
    size = vectors.groupBy(F.size("embedding").alias("n")).count().filter("n > 0").orderBy(F.desc("count"), "n").first()
    size = size["n"] if size else 0
    rows = vectors.select("vec_id", F.transform("embedding", lambda x: x.cast("double")).alias("embedding"), is_query.alias("asked"))
    rows = stored(rows.filter(F.col("vec_id").isNotNull() & usable("embedding", size)).distinct(), "neighbours-vectors")
    # Of equal vectors, only the k + 1 smallest ids can be among the nearest.
    equal = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = stored(rows.withColumn("n", F.row_number().over(equal)).filter(F.col("n") <= k + 1).groupBy("embedding").agg(
        F.min("vec_id").alias("name"), F.sort_array(F.collect_list("vec_id")).alias("ids")), "neighbours-distinct")
    sample = sampled(distinct, F.xxhash64("name"), SAMPLE).select("embedding").toArrow()["embedding"].combine_chunks()
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    index = spark.sparkContext.broadcast(fit(_matrix(sample), k))  # centroids: of fixed size

    def quantised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two = index.value.cells(_matrix(batch.column("embedding")))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(one.astype(np.int32)), pa.array(two.astype(np.int32))],
                                             [*batch.schema.names, "one", "two"])

    entries = stored(distinct.mapInArrow(quantised, schema_with(distinct, one="integer", two="integer")), "neighbours-entries")
    full = index.value
    full.counts = np.zeros_like(full.counts)
    for row in entries.groupBy("one", "two").count().collect():  # at most CENTROIDS squared
        full.counts[row["one"], row["two"]] = row["count"]
    filled = spark.sparkContext.broadcast(full)
    blocks = -(-full.counts.sum(1) // BLOCK)

    asked = stored(rows.filter("asked").groupBy("embedding").agg(F.min("vec_id").alias("query")), "neighbours-queries")
    query_blocks = max(1, -(-asked.count() // BLOCK))

    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                chosen = np.stack([filled.value.search(q, k + 1) for q in _matrix(part.column("embedding"))])
                query, one = np.nonzero(chosen.any(2))
                bits = [np.packbits(row).tobytes() for row in chosen[query, one]]
                yield pa.RecordBatch.from_arrays(
                    [*part.take(pa.array(query)).columns, pa.array(one.astype(np.int32)), pa.array(bits, pa.binary())],
                    [*part.schema.names, "one", "seconds"])

    blocks_of = F.get(F.array(*[F.lit(int(b)) for b in blocks]), "one")
    # Walking the index is heavy for its few bytes, so queries are spread by number, not by size.
    spread = asked.repartition(max(query_blocks, spark.sparkContext.defaultParallelism))
    visits = spread.mapInArrow(routed, schema_with(asked, one="integer", seconds="binary")).select(
        "*", F.pmod(F.xxhash64("query"), F.lit(query_blocks)).cast("int").alias("queries"),
        F.explode(F.sequence(F.lit(0), blocks_of - 1)).alias("block"))
    dealt = entries.select(
        "*", F.pmod(F.xxhash64("name"), blocks_of).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("queries"))

    def reranked(left: pa.Table, right: pa.Table) -> pa.Table:
        queries, rows_, out = left["query"].to_numpy(), right.num_rows, []
        if rows_ and len(queries):
            asked_, held = _matrix(left["embedding"].combine_chunks()), _matrix(right["embedding"].combine_chunks())
            seconds = np.stack([np.unpackbits(np.frombuffer(b, np.uint8)) for b in left["seconds"].to_pylist()]).astype(bool)
            two, names = right["two"].to_numpy(), right["name"].to_numpy()
            # How far rounding may move a product, well above what it does.
            slack = 1e-12 * np.linalg.norm(asked_, axis=1) * np.linalg.norm(held, axis=1).max()
            for at in range(0, len(queries), 512):
                some = slice(at, at + 512)
                scores = np.where(seconds[some][:, two], asked_[some] @ held.T, -np.inf)
                # All that tie with the last one needed, then the smallest ids among them.
                last = -np.partition(-scores, k, axis=1)[:, k] if k < rows_ else np.full(len(scores), -np.inf)
                row, best = np.nonzero((scores >= (last - slack[some])[:, None]) & np.isfinite(scores))
                exact = _products(asked_, held, row + at, best)
                order = np.lexsort((names[best], -exact, row))
                order = order[np.arange(len(row)) - np.searchsorted(row, row) <= k]
                out.append((queries[row[order] + at], names[best[order]], exact[order]))
        columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.table(dict(zip(("query", "name", "score"), columns, strict=True)))

    keys = ["one", "block", "queries"]
    near = visits.groupBy(*keys).cogroup(dealt.drop("ids").groupBy(*keys)).applyInArrow(
        reranked, "query long, name long, score double")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "name")
    # The nearest k + 1 vectors hold at least as many ids, the query's own among them.
    top = stored(near.withColumn("n", F.row_number().over(best)).filter(F.col("n") <= k + 1).drop("n"), "neighbours-found")
    members = entries.select("name", "ids")
    lists = top.join(members, "name").groupBy("query").agg(F.collect_list(F.struct("score", "ids")).alias("near"))
    pairs = F.flatten(F.transform("near", lambda n: F.transform(n["ids"], lambda i: F.struct(
        (-n["score"]).alias("minus"), i.alias("vec_id")))))
    ordered = lists.select("query", F.slice(F.sort_array(pairs), 1, k + 1).alias("near"))
    named = rows.filter("asked").join(asked, "embedding").select(F.col("vec_id").alias("query_id"), "query").distinct()
    others = F.slice(F.filter("near", lambda n: n["vec_id"] != F.col("query_id")), 1, k)
    return named.join(ordered, "query").select("query_id", F.posexplode(others)).select(
        "query_id", (F.col("pos") + 1).alias("rank"), F.col("col.vec_id").alias("vec_id"), (-F.col("col.minus")).alias("score"))


def _products(a: np.ndarray, b: np.ndarray, rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Inner products of pairs of rows, summed in one order wherever they stand."""
    return np.concatenate([(a[rows[i:i + 8192]] * b[others[i:i + 8192]]).sum(1) for i in range(0, max(1, len(rows)), 8192)])
