"""Token-id files in Simple-8b word-aligned coding.

Texts are encoded with a vocabulary file of the tokenizers library, ordered by doc_id over
the whole corpus, and written as files of 64-bit words. The upper four bits of a word select
how many ids it holds and how wide they are; an id too wide for its slot is written as all
ones there and kept in a list of escapes. Blocks of BLOCK ids start at known words, so a
reader can decode any block alone, all words of it at once.

A file is a Parquet table of segments, which any storage that Spark reads can hold. Each
segment is a run of consecutive documents: their ids and token counts, the coded words, the
escapes, and the offsets of its blocks in both.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cinecat.llm.common import gather_runs, python_stages, starts_of, text_batches
from cinecat.session import run_dir

#: Ids per word and bits per id of each selector.
SELECTORS = ((60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30))
#: Ids per block; blocks can be decoded on their own.
BLOCK = 1 << 14
#: Ids per segment at least, except for the last; documents stay whole.
SEGMENT = 1 << 18
#: Cost of an escape in bits.
ESCAPE = 32
#: Pieces of text whose ids a worker remembers.
KNOWN_CHUNKS = 1 << 20

#: str.split() also cuts at these four characters, which the tokenizer keeps.
_SEPARATORS = re.compile("[\x1c-\x1f]").search
_CHUNKS = re.compile(r"(?:[\x1c-\x1f]|\S)+").findall

SEGMENT_SCHEMA = ("shard int, first long, counts array<int>, words binary, escapes binary, "
                  "word_offsets binary, escape_offsets binary")


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Code unsigned 32-bit ids: words, escapes, and where each block starts in both."""
    n = len(ids)
    values = np.concatenate([ids, np.zeros(60, np.uint32)]).astype("<u4")
    best = np.full(n, np.iinfo(np.int32).max, np.int32)
    for selector, (size, width) in enumerate(SELECTORS):
        wide = np.zeros(len(values) + 1, np.int32)
        np.cumsum(values >= (1 << width) - 1, out=wide[1:])
        cost = wide[size:size + n] - wide[:n]  # escapes, then bits per id in units that all sizes divide
        cost *= ESCAPE * 420 // size << 4
        cost += (64 * 420 // size << 4) + selector
        np.minimum(best, cost, out=best)
    choice = best & 15
    count = np.array([size for size, _ in SELECTORS])[choice]
    # A word ends with its block.
    after = np.minimum(np.arange(n) + count, (np.arange(n) // BLOCK + 1) * BLOCK).tolist()
    at, firsts = 0, []
    while at < n:
        firsts.append(at)
        at = after[at]
    first = np.array(firsts, np.int64)
    length = np.diff(np.append(first, n))
    selected = choice[first]
    words, escaped = selected.astype(np.uint64) << np.uint64(60), []
    for selector, (size, width) in enumerate(SELECTORS):
        rows = np.flatnonzero(selected == selector)
        for slot in range(size if len(rows) else 0):
            some = rows[length[rows] > slot]
            value, top = values[first[some] + slot].astype(np.uint64), np.uint64((1 << width) - 1)
            words[some] |= np.minimum(value, top) << np.uint64(width * slot)
            escaped.append(first[some][value >= top] + slot)
    where = np.sort(np.concatenate(escaped)) if escaped else np.zeros(0, np.int64)
    blocks = np.arange(0, n, BLOCK)
    return (words, values[where].astype("<u4"), np.searchsorted(first, blocks).astype("<u4"),
            np.searchsorted(where, blocks).astype("<u4"))


def unpack(n: int, words: np.ndarray, escapes: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
    """The n ids behind coded words of whole blocks, as little-endian 32-bit integers."""
    out = np.zeros(n, "<u4")
    if not n:
        return out
    selected = (words >> np.uint64(60)).astype(np.int64)
    ends = np.cumsum(np.array([size for size, _ in SELECTORS])[selected])
    begins = ends - np.array([size for size, _ in SELECTORS])[selected]
    block = np.searchsorted(word_offsets, np.arange(len(words)), "right") - 1
    first = begins - begins[word_offsets][block] + block * BLOCK
    limit = np.minimum((block + 1) * BLOCK, n)
    escaped = []
    for selector, (size, width) in enumerate(SELECTORS):
        rows = np.flatnonzero(selected == selector)
        top = np.uint64((1 << width) - 1)
        for slot in range(size if len(rows) else 0):
            some = rows[first[rows] + slot < limit[rows]]
            value = (words[some] >> np.uint64(width * slot)) & top
            out[first[some] + slot] = value
            escaped.append((first[some] + slot)[value == top])
    out[np.sort(np.concatenate(escaped))] = escapes
    return out


class ChunkIds(dict):
    """Token ids of the pieces of text between white space, each encoded once.

    The tokenizer drops white space and never joins what it separates, so a text's ids are
    those of its pieces end to end.
    """

    def __init__(self, path: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        (self.border,) = self._encode("\0")
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.flat, self.ends, self.fresh = array("I"), array("q", [0]), []

    def _encode(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def __missing__(self, chunk: str) -> int:
        self.fresh.append(chunk)
        self[chunk] = place = len(self)
        return place

    def _learn(self) -> None:
        """Encode the new pieces in one text, with a border behind each."""
        for at in range(0, len(self.fresh), 10_000):
            some = self.fresh[at:at + 10_000]
            ids = np.array(self._encode(" \0 ".join([*some, ""])), np.uint32)
            borders = np.flatnonzero(ids == self.border)
            if len(borders) == len(some):
                ids, lengths = np.delete(ids, borders), np.diff(borders, prepend=-1) - 1
            else:  # a piece holds the border's character
                found = [self._encode(chunk) for chunk in some]
                ids, lengths = np.array([i for f in found for i in f], np.uint32), np.array(list(map(len, found)))
            self.ends.frombytes((np.cumsum(lengths, dtype=np.int64) + self.ends[-1]).tobytes())
            self.flat.frombytes(ids.tobytes())
        self.fresh = []

    def encode(self, texts: list[str], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, each closed by end_id, and the number of each text's."""
        if len(self) > KNOWN_CHUNKS:
            self.forget()
        counts, places = [], []
        for text in texts:
            if text.isascii():
                text = text.lower()  # as the tokenizer will, for fewer different pieces
            chunks = _CHUNKS(text) if _SEPARATORS(text) else text.split()
            counts.append(len(chunks))
            places += map(self.__getitem__, chunks)
        self._learn()
        ends, flat, place = np.frombuffer(self.ends, np.int64), np.frombuffer(self.flat, np.uint32), np.array(places, np.int64)
        starts, sizes = ends[place], ends[place + 1] - ends[place]
        bounds = starts_of(sizes)[starts_of(np.array(counts))]
        return np.insert(flat[gather_runs(starts, sizes)], bounds[1:], end_id), np.diff(bounds) + 1


@cache
def chunk_ids(path: str) -> ChunkIds:
    """One per worker process, which keeps what it has learnt from task to task."""
    return ChunkIds(path)


def write_token_files(docs: DataFrame, vocabulary: str, end_id: int = 1, path: str | None = None) -> str:
    """Encode every text and write the token files; returns their folder.

    Documents are laid out by doc_id, NULL ids first; equal ids follow in the order of their
    texts. NULL and empty texts hold the end id alone. Columns besides doc_id and text are
    ignored. vocabulary is a file of the tokenizers library that the driver can read.
    """
    spark = docs.sparkSession
    python_stages(spark)
    spark.sparkContext.addFile(vocabulary)
    name = os.path.basename(vocabulary)
    path = path or run_dir(spark, "token-files")
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, known, first = TaskContext.get().partitionId(), chunk_ids(SparkFiles.get(name)), 0
        doc_ids, counts, ids = [], [], []

        def segment() -> pa.RecordBatch:
            lengths, flat = np.concatenate(counts), np.concatenate(ids)
            packed = [pa.array([x.tobytes()], pa.binary()) for x in pack(flat)]
            columns = [pa.array([shard], pa.int32()), pa.array([first], pa.int64()), pa.array([lengths], pa.list_(pa.int32())), *packed]
            docs_of = pa.ListArray.from_arrays([0, len(lengths)], pa.concat_arrays(doc_ids))
            return pa.RecordBatch.from_arrays([docs_of, *columns], ["doc_ids", *names])

        for batch, texts in text_batches(batches):
            at = 0
            while at < len(texts):  # a few texts at a time, by size
                stop, size = at, 0
                while stop < len(texts) and size < SEGMENT:
                    size += len(texts[stop])
                    stop += 1
                flat, lengths = known.encode(texts[at:stop], end_id)
                doc_ids.append(batch.column("doc_id")[at:stop])
                counts.append(lengths)
                ids.append(flat)
                at = stop
                if sum(map(len, ids)) >= SEGMENT:
                    yield segment()
                    first += sum(map(len, ids))
                    doc_ids, counts, ids = [], [], []
        if ids:
            yield segment()

    names = [column.split()[0] for column in SEGMENT_SCHEMA.split(", ")]
    id_type = docs.schema["doc_id"].dataType.simpleString()
    ordered.mapInArrow(coded, f"doc_ids array<{id_type}>, {SEGMENT_SCHEMA}").write.parquet(path)
    return path


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files: doc_id, start, n_tokens and tokens.

    start counts the ids of all documents before it in the corpus; tokens are the ids as
    little-endian 32-bit integers.
    """
    python_stages(spark)
    segments = spark.read.parquet(path)
    id_type = segments.schema["doc_ids"].dataType.elementType.simpleString()

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                doc_ids = batch.column("doc_ids")[row].values
                lengths = batch.column("counts")[row].values.to_numpy()
                words, escapes, offsets = (np.frombuffer(batch.column(c)[row].as_py(), kind) for c, kind in (
                    ("words", "<u8"), ("escapes", "<u4"), ("word_offsets", "<u4")))
                ends = starts_of(lengths)
                data = unpack(int(ends[-1]), words, escapes, offsets)
                tokens = pa.Array.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(4 * ends), pa.py_buffer(data)])
                first = batch.column("first")[row].as_py()
                for at in range(0, len(lengths), 512):
                    some = slice(at, at + 512)
                    yield pa.RecordBatch.from_arrays(
                        [doc_ids[some], pa.array(np.repeat(batch.column("shard")[row].as_py(), len(lengths[some])), pa.int32()),
                         pa.array(first + ends[:-1][some]), pa.array(lengths[some].astype(np.int64)),
                         tokens[some].cast(pa.binary())], ["doc_id", "shard", "inside", "n_tokens", "tokens"])

    # One row per shard, so its running sum fits a task of any size of corpus.
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    size = F.aggregate("counts", F.lit(0).cast("long"), lambda total, n: total + n)
    shards = segments.groupBy("shard").agg(F.sum(size).alias("size")).select(
        "shard", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    documents = segments.drop("escape_offsets").mapInArrow(
        decoded, f"doc_id {id_type}, shard int, inside long, n_tokens long, tokens binary")
    return documents.join(F.broadcast(shards), "shard").select(
        "doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "tokens")
