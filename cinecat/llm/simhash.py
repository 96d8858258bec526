"""Near-duplicate documents by SimHash, with candidates from the pigeonring principle.

A fingerprint of 64 bits is read as a ring of max_bits + 1 segments. If two fingerprints
differ in at most max_bits bits, some segment starts a chain in which every l consecutive
segments differ in fewer than l bits. So the first segment of the chain is equal, the first
two differ in one bit at most, and so on: pairs are looked up by the first two segments and
dropped at the first chain length that breaks its budget, before the full Hamming check.

Equal fingerprints are one node. A crowded segment value is split into blocks whose pairs
are compared in separate tasks, and a task reports only the edges that hold its groups
together, never all pairs. Components are found by Spark over those edges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinecat.llm.common import gather_runs, python_stages, schema_with, starts_of, stored, text_batches
from cinecat.operators.graph import component_roots

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
#: Fingerprints of one segment value compared in one task, at least.
BLOCK = 1024
#: Candidate pairs held in memory at once.
PAIRS = 1 << 20


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text, as an unsigned integer; 0 without words."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line, ends = b" ".join(words), np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[shingle_words - 1:].tolist() or [len(line)]
    first = [0, *(ends[:len(last) - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for part in range(0, len(last), 1 << 16):
        spans = zip(first[part:part + (1 << 16)], last[part:part + (1 << 16)], strict=True)
        hashes = np.array([digest(line[a:b], HASH_SEED) for a, b in spans], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(last), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, text_hash and fingerprint (the 64 bits as a long) of every document."""
    python_stages(docs.sparkSession)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_batches(batches):
            found = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), pa.array(found)], ["doc_id", "text_hash", "fingerprint"])

    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    return rows.mapInArrow(hashed, schema_with(docs.select("doc_id"), text_hash="long", fingerprint="long"))


def segments(max_bits: int) -> list[tuple[int, int]]:
    """(shift, width) of the ring's segments, which cover all 64 bits."""
    bounds = [64 * i // (max_bits + 1) for i in range(max_bits + 2)]
    return [(a, b - a) for a, b in zip(bounds, bounds[1:], strict=False)]


def _merge(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of each pair (a, b); roots holds the smallest member of each group."""
    while len(a):
        x, y = roots[a], roots[b]
        open_ = x != y
        a, b, x, y = a[open_], b[open_], x[open_], y[open_]
        np.minimum.at(roots, np.maximum(x, y), np.minimum(x, y))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def linked(groups: np.ndarray, prints: np.ndarray, start: int, max_bits: int) -> np.ndarray:
    """Index of a linked fingerprint of the same group that stands for each one's cluster.

    start is the segment that all fingerprints of a group have in common. Rows come in
    any order; the result has one index per row.
    """
    ring = segments(max_bits)
    ring = [ring[(start + i) % len(ring)] for i in range(len(ring))]
    masks = [np.uint64(sum(((1 << w) - 1) << s for s, w in ring[:n])) for n in range(2, len(ring) + 1)]
    shift, width = ring[1] if len(ring) > 1 else (0, 0)
    _, dense = np.unique(groups, return_inverse=True)
    keys = (dense.astype(np.int64) << width) | ((prints >> np.uint64(shift)) & np.uint64((1 << width) - 1)).astype(np.int64)
    order = np.argsort(keys, kind="stable")
    keys, values = keys[order], prints[order]
    roots = np.arange(len(keys))
    for flip in [0, *(1 << np.arange(width))]:
        low = np.searchsorted(keys, keys ^ flip, "left")
        high = np.searchsorted(keys, keys ^ flip, "right")
        low = np.maximum(low, np.arange(len(keys)) + 1)  # each pair once
        sizes = np.maximum(high - low, 0)
        rows = np.flatnonzero(sizes)
        ends, at = np.cumsum(sizes[rows]), 0
        while at < len(rows):
            done = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, done + PAIRS, "right")))
            part = rows[at:stop]
            a, b = np.repeat(part, sizes[part]), gather_runs(low[part], sizes[part])
            for length, mask in enumerate(masks, 2):
                near = np.bitwise_count((values[a] ^ values[b]) & mask) < length
                a, b = a[near], b[near]
            roots = _merge(roots, a, b)
            at = stop
    out = np.empty(len(keys), np.int64)
    out[order] = order[roots]
    return out


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges (a, b) that connect all fingerprints within max_bits of each other, directly or not.

    distinct has one column, fingerprint, without repeats. With max_bits 0 there are no edges.
    """
    ring = segments(max_bits)
    if max_bits == 0:
        return distinct.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).limit(0)
    print_ = F.col("fingerprint")
    values = [F.struct(F.lit(i).alias("start"), F.shiftrightunsigned(print_, s).bitwiseAND((1 << w) - 1).alias("value"))
              for i, (s, w) in enumerate(ring)]
    keyed = distinct.select("fingerprint", F.inline(F.array(*values)))
    # A value with several times its usual share is split; pairs of blocks meet in their own groups.
    block = max(BLOCK, 4 * distinct.count() >> min(w for _, w in ring))
    crowded = keyed.groupBy("start", "value").count().select(
        "start", "value", F.ceil(F.col("count") / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    dealt = keyed.join(crowded, ["start", "value"]).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "fingerprint", "start",
        F.xxhash64("start", "value", F.least(own, "other"), F.greatest(own, "other")).alias("meeting"))

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, "meeting"):
            start = table["start"].to_numpy()
            for segment in np.unique(start):
                here = start == segment
                prints = table["fingerprint"].to_numpy()[here]
                other = prints[linked(table["meeting"].to_numpy()[here], prints.view(np.uint64), int(segment), max_bits)]
                found = other != prints
                yield pa.RecordBatch.from_arrays([pa.array(prints[found]), pa.array(other[found])], ["a", "b"])

    return dealt.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(edges, "a long, b long")


def _whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int = 1 << 19) -> Iterator[pa.Table]:
    """Tables of some rows that hold whole groups of a sorted key."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            table = pa.Table.from_batches(held).combine_chunks()
            keys = table[key].to_numpy()
            cut = int(np.searchsorted(keys, keys[-1], "left"))
            if cut:
                yield table.slice(0, cut)
                held = table.slice(cut).to_batches()
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _components(prints: DataFrame, name: Column, max_bits: int) -> DataFrame:
    """fingerprint and component_id, the smallest name in its component, of each fingerprint."""
    nodes = stored(prints.groupBy("fingerprint").agg(F.min(name).alias("first")), "simhash-nodes")
    roots = component_roots(fingerprint_links(nodes.select("fingerprint"), max_bits)).withColumnRenamed(
        "node", "fingerprint")
    members = nodes.join(roots, "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("to", "fingerprint").alias("root"))
    names = members.groupBy("root").agg(F.min("first").alias("component_id"))
    return members.join(names, "root").select("fingerprint", "component_id")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id.

    Documents are linked when their fingerprints differ in at most max_bits bits;
    component_id is the smallest doc_id that can be reached, the document included. Texts
    without words, NULL ones too, have the fingerprint zero and are linked like any other.
    Rows with a NULL doc_id link others but are never a component's name. Repeated rows
    each get a row.
    """
    prints = stored(fingerprints(docs, shingle_words), "simhash-fingerprints")
    named = _components(prints, F.col("doc_id"), max_bits)
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each component, with all its columns.

    It is the one with the smallest doc_id; among rows that share it, or if none has an id,
    the one with the smallest hash of its text. Rows equal in doc_id and text stay once.
    """
    prints = stored(fingerprints(docs, shingle_words), "simhash-fingerprints")
    name = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "text_hash")
    named = _components(prints, name, max_bits).select(
        F.col("component_id.doc_id").alias("_kept"), F.col("component_id.text_hash").alias("_hash")).distinct()
    same = F.col("doc_id").eqNullSafe(F.col("_kept")) & (F.xxhash64("text") == F.col("_hash"))
    return docs.join(named, same, "left_semi").dropDuplicates(["doc_id", "text"])
