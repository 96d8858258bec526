"""Byte-level BPE over a whole corpus, encoding every distinct pre-token once.

A corpus repeats its words, and BPE treats each pre-token on its own, so the work is split:

1. Documents are read in blocks. A block lists its distinct pre-tokens and, for every
   position, which of them stands there.
2. The listed pre-tokens are shuffled by their hash. All copies of one meet in one task,
   which encodes it once and answers each block that asked.
3. Blocks and answers are shuffled together, and the ids are put back by position.

A frequent word travels once per block instead of once per occurrence, so no word is hot.
Blocks are read twice, for their lists and for their positions, instead of being stored; a
block's name is a digest of its texts, so both readings always agree or the job fails.

Decoding looks each id up in the token-byte table, whose size is the vocabulary's.
"""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinecat.llm.common import gather_runs, lean, python_stages, schema_with, starts_of, text_batches

#: How texts are split before encoding.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of text in a block, except that documents stay whole.
BLOCK_CHARS = 6 << 20
#: A task forgets the words it has encoded once it knows so many.
KNOWN_WORDS = 300_000
#: From this length on, a text's pre-tokens are taken one by one instead of listed.
LONG_TEXT = 1 << 20

_SPLIT = regex.compile(PATTERN)


def read_ranks(spark, path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file, wherever the file system holds it."""
    if os.path.exists(path):
        with open(path, "rb") as file:
            lines = file.read().splitlines()
    else:
        lines = [r.value.encode() for r in spark.read.text(path).collect()]
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line)}


def _packed(array: np.ndarray) -> bytes:
    """Integers as compressed bytes, equal byte positions side by side."""
    planes = np.ascontiguousarray(array.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return zstandard.compress(planes.tobytes())


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel().astype(np.int64)


def _blocks(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[tuple]:
    """(name, pre-tokens, part of each, positions, doc_ids, pre-tokens per document) of each block.

    Pre-tokens are listed by frequency, which keeps the positions' numbers small.
    """
    def fresh():
        index: dict[str, int] = defaultdict()
        index.default_factory = index.__len__
        return index, [], [], xxhash.xxh64(), 0

    def finish():
        flat = np.concatenate(places) if places else np.zeros(0, np.uint32)
        order = np.argsort(-np.bincount(flat, minlength=len(index)), kind="stable")
        rank = np.empty(len(order), np.uint32)
        rank[order] = np.arange(len(order))
        words = [w.encode() for w in index]
        words = [words[i] for i in order]
        part = np.fromiter(map(crc32, words), np.uint32, len(words)) % parts
        name = int.from_bytes(digest.digest(), "little", signed=True)
        return name, words, part, rank[flat], ids, [len(p) for p in places]

    index, places, ids, digest, size = fresh()
    for batch, texts in text_batches(batches):
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts, strict=True):
            words = _SPLIT.findall(text) if len(text) < LONG_TEXT else (m[0] for m in _SPLIT.finditer(text))
            places.append(np.fromiter(map(index.__getitem__, words), np.uint32))
            ids.append(doc_id)
            digest.update(f"{doc_id} {len(text)} {text}".encode())
            size += len(text)
            if size >= BLOCK_CHARS:
                yield finish()
                index, places, ids, digest, size = fresh()
    if ids:
        yield finish()


def encode_texts(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Token ids of every text: doc_id and tokens, the ids as little-endian 32-bit integers.

    Ids equal those of the tiktoken library without special tokens. NULL and empty texts
    have no tokens. Repeated rows each get a row; columns besides doc_id and text are
    ignored. The input must read the same when read again, as stored tables do.
    """
    spark = docs.sparkSession
    python_stages(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    vocabulary = spark.sparkContext.broadcast(ranks)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    source = docs.select("doc_id", "text")

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, words, part, *_ in _blocks(batches, parts):
            order = np.argsort(part, kind="stable")
            bounds = np.searchsorted(part[order], np.arange(parts + 1)).tolist()
            lengths = np.fromiter(map(len, words), np.int64, len(words))[order]
            words = [words[i] for i in order]
            filled = [p for p in range(parts) if bounds[p] < bounds[p + 1]]
            spans = [slice(bounds[p], bounds[p + 1]) for p in filled]
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(filled), pa.int64()), pa.array(filled, pa.int32()),
                 pa.array([_packed(lengths[s]) for s in spans], pa.binary()),
                 pa.array([zstandard.compress(b"".join(words[s])) for s in spans], pa.binary())],
                ["block", "part", "lengths", "data"])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=vocabulary.value, special_tokens={})
        known: dict[bytes, list[int]] = {}
        for batch in lean(batches):
            lengths_out, data_out = [], []
            if len(known) > KNOWN_WORDS:
                known.clear()
            for lengths, data in zip(batch.column("lengths").to_pylist(), batch.column("data").to_pylist(), strict=True):
                data, ends = zstandard.decompress(data), starts_of(_unpacked(lengths)).tolist()
                answers = []
                for a, b in zip(ends, ends[1:], strict=False):
                    word = data[a:b]
                    ids = known.get(word)
                    if ids is None:
                        ids = known[word] = encoder.encode_ordinary(word.decode())
                    answers.append(ids)
                lengths_out.append(_packed(np.fromiter(map(len, answers), np.int64, len(answers))))
                data_out.append(_packed(np.array([i for ids in answers for i in ids], np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("block"), batch.column("part"), pa.array(lengths_out, pa.binary()), pa.array(data_out, pa.binary())],
                ["block", "part", "lengths", "data"])

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, _, part, places, ids, counts in _blocks(batches, parts):
            yield pa.RecordBatch.from_arrays(
                [pa.array([name], pa.int64()), pa.array([parts], pa.int32()), pa.array([_packed(part)], pa.binary()),
                 pa.array([_packed(places)], pa.binary()), pa.array([ids], pa.list_(doc_type)),
                 pa.array([counts], pa.list_(pa.int64()))],
                ["block", "part", "lengths", "data", "doc_ids", "counts"])

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, answers = None, {}
        for batch in lean(batches):
            for row in range(batch.num_rows):
                name, part = batch.column("block")[row].as_py(), batch.column("part")[row].as_py()
                lengths, data = (_unpacked(batch.column(c)[row].as_py()) for c in ("lengths", "data"))
                if name != block:
                    block, answers = name, {}
                if part < parts:
                    answers[part] = lengths, data
                    continue
                if set(answers) != set(np.unique(lengths).tolist()):
                    raise RuntimeError("the documents changed between two readings; store them first")
                sizes, tokens = _dictionary(answers, lengths)
                ends = starts_of(np.array(batch.column("counts")[row].as_py(), np.int64))
                starts = starts_of(sizes)[:-1]
                ids = batch.column("doc_ids")[row].as_py()
                for first in range(0, len(ids), 256):
                    some = range(first, min(first + 256, len(ids)))
                    found = []
                    for i in some:
                        here = data[ends[i]:ends[i + 1]]
                        found.append(tokens[gather_runs(starts[here], sizes[here])].tobytes())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([ids[i] for i in some], doc_type), pa.array(found, pa.binary())], ["doc_id", "tokens"])

    doc_type = pa.int32() if id_type == "int" else pa.string() if id_type == "string" else pa.int64()
    message = "block long, part int, lengths binary, data binary"
    answers = source.mapInArrow(listed, message).repartition("part").mapInArrow(encoded, message)
    positions = source.mapInArrow(placed, f"{message}, doc_ids array<{id_type}>, counts array<long>")
    return (
        positions.unionByName(answers, allowMissingColumns=True)
        .repartition("block").sortWithinPartitions("block", "part")
        .mapInArrow(joined, f"doc_id {id_type}, tokens binary")
    )


def _dictionary(answers: dict[int, tuple], part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids per listed pre-token and all ids end to end, in the block's own order."""
    if not len(part):
        return np.zeros(0, np.int64), np.zeros(0, "<u4")
    order = np.argsort(part, kind="stable")
    lengths = np.concatenate([answers[p][0] for p in sorted(answers)])
    flat = np.concatenate([answers[p][1] for p in sorted(answers)])
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    starts = starts_of(lengths)[:-1]
    return lengths[place], flat[gather_runs(starts[place], lengths[place])].astype("<u4")


def decode_tokens(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add data, the bytes that the tokens stand for, to rows with a tokens column.

    NULL tokens give NULL. An id outside the vocabulary fails the job.
    """
    spark = encoded.sparkSession
    python_stages(spark)
    table = spark.sparkContext.broadcast({rank: token for token, rank in ranks.items()})

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = table.value.__getitem__
        for batch in lean(batches):
            data = [t if t is None else b"".join(map(token, np.frombuffer(t, "<u4").tolist()))
                    for t in batch.column("tokens").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(data, pa.binary())], [*batch.schema.names, "data"])

    return encoded.mapInArrow(decode, schema_with(encoded, data="binary"))


def round_trip(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Encode and decode every text: doc_id, n_tokens, tokens, ids_sha256 and decoded_sha256."""
    return decode_tokens(encode_texts(docs, ranks), ranks).select(
        "doc_id", F.floor(F.length("tokens") / 4).alias("n_tokens"), "tokens",
        F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("data", 256).alias("decoded_sha256"))
