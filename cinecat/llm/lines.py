"""Drop lines that repeat an earlier line, up to one edited word.

Lines are compared as sequences of words. Two different lines are one edit apart (a word
replaced, added or removed) exactly if deleting one word from one or both of them gives the
same sequence, so every line emits its deletion variants as hashed keys, and equal keys
bring candidate lines together. The edit distance of each candidate pair is then verified on
the words themselves.

Most lines resemble no other, so their variants would be wasted. One edit leaves the first
or the second half of a line untouched. A first pass finds the halves that several different
lines share and marks them in a bitmap of fixed size; only lines with a marked half emit
variants. A full bitmap would let more lines through but never lose one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cinecat.llm.common import python_stages, schema_with, stored, text_batches

#: A line with fewer words, and fewer bytes of UTF-8 in them, is short: texts keep it even if
#: it repeats, as a few words in common don't make a passage. Bytes count for scripts that
#: don't part their words.
MIN_WORDS, MIN_BYTES = 5, 60
#: Shorter lines only repeat when they are equal.
EDIT_WORDS = 10
#: Size of the bitmap of shared halves: 2^26 bits are 8 MB.
SLOT_BITS = 26

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_REPLACED, _WHOLE, _DELETED = 0, 1, 2
_KEY = "decimal(38,0)"


def _signed(values: list[int] | np.ndarray) -> pa.Array:
    return pa.array(np.asarray(values, np.uint64).view(np.int64))


def line_key(words: list[bytes]) -> int:
    return xxh64_intdigest(b" ".join(words), len(words))


def half_keys(words: list[bytes]) -> list[int]:
    """Keys of both halves, cut for a partner as long as the line and for a shorter one."""
    n, out = len(words), []
    for shorter in (n, n - 1):
        cut = shorter // 2
        out.append(xxh64_intdigest(b" ".join(words[:cut]), 2 * shorter))
        out.append(xxh64_intdigest(b" ".join(words[n - shorter + cut:]), 2 * shorter + 1))
    return out


def deletion_keys(words: list[bytes], shared: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed keys of the line and its deletion variants, and the role each key plays.

    Replaced words match at the same position among lines of one length; an added word
    matches a shorter line as a whole. shared has a bit for each of half_keys that another
    line has too, and only positions outside a shared half can hold the edit.
    """
    n = len(words)
    powers = np.full(n + 1, _BASE, np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers, dtype=np.uint64)
    terms = np.array([xxh64_intdigest(w) for w in words], np.uint64) * powers[:n]
    sums = np.concatenate([[np.uint64(0)], np.cumsum(terms, dtype=np.uint64)])
    without = sums[:-1] + (sums[-1] - sums[1:]) * np.uint64(_INVERSE) + np.uint64(n - 1)
    at = np.arange(n)

    def positions(first: int, second: int, cut: int) -> np.ndarray:
        return at[((at >= cut) & bool(shared & first)) | ((at < cut) & bool(shared & second))]

    same, longer = positions(1, 2, n // 2), positions(4, 8, (n - 1) // 2)
    replaced = without[same] * np.uint64(_BASE) + same.astype(np.uint64) + np.uint64(1)
    whole = np.array([sums[-1] + np.uint64(n)] if shared & 3 else [], np.uint64)
    roles = np.repeat(np.array([_REPLACED, _WHOLE, _DELETED], np.int8), [len(same), len(whole), len(longer)])
    return np.concatenate([replaced, whole, without[longer]]), roles


def within_one_edit(a: list[str], b: list[str]) -> bool:
    """Whether at most one word must be replaced, added or removed."""
    if abs(len(a) - len(b)) > 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    return a[at + (len(a) >= len(b)):] == b[at + (len(b) >= len(a)):]


def _split(text: str) -> Iterator[tuple[int, list[bytes]]]:
    """Number and words of each line that has any."""
    for number, line in enumerate(text.encode("utf-8", "replace").split(b"\n")):
        words = line.split()
        if words:
            yield number, words


def is_short(words: list[bytes]) -> bool:
    return len(words) < MIN_WORDS and sum(map(len, words)) < MIN_BYTES


def _halves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, texts in text_batches(batches):
        found = {(key, line_key(words)) for t in texts for _, words in _split(t) if len(words) >= EDIT_WORDS
                 for key in half_keys(words)}
        keys = np.array(list(found), np.uint64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([_signed(keys[:, 0].copy()), _signed(keys[:, 1].copy())], ["half", "line_key"])


def _shared_halves(docs: DataFrame) -> np.ndarray:
    """Bitmap of the halves that different lines have in common, at most 2^SLOT_BITS bits."""
    halves = docs.select("text").mapInArrow(_halves, "half long, line_key long").groupBy("half").agg(
        F.min("line_key").alias("a"), F.max("line_key").alias("b")).filter("a != b")
    slot = F.shiftrightunsigned("half", 64 - SLOT_BITS)
    bits = halves.select(F.shiftright(slot, 6).alias("word"), F.expr("1L").alias("one"), slot.bitwiseAND(63).cast("int").alias("at"))
    words = bits.groupBy("word").agg(F.bit_or(F.expr("shiftleft(one, at)")).alias("bits")).toArrow()
    out = np.zeros(1 << (SLOT_BITS - 6), np.uint64)
    out[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return out


def _order() -> Column:
    """Document order of a line as one number: by doc_id, hash of the text, and line number.

    Documents without an id come last, ordered by the whole hash; 31 bits of it tell apart
    different texts with the same id.
    """
    def power(bits: int) -> Column:
        return F.lit(str(1 << bits)).cast(_KEY)

    text = F.col("text_hash")
    known = F.col("doc_id").cast(_KEY) * power(31) + F.shiftrightunsigned(text, 33).cast(_KEY)
    unknown = power(95) + text.cast(_KEY)
    return (F.coalesce(known, unknown).cast(_KEY) * power(31) + F.col("line").cast(_KEY)).cast(_KEY)


def _all_lines(docs: DataFrame) -> DataFrame:
    """Every line with a word: doc_id, text_hash, line, line_key, short; words and shared where variants are due."""
    bitmap = docs.sparkSession.sparkContext.broadcast(_shared_halves(docs))

    def shared_half(key: int) -> bool:
        slot = key >> (64 - SLOT_BITS)
        return bool(int(bitmap.value[slot >> 6]) >> (slot & 63) & 1)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_batches(batches):
            rows, numbers, keys, short, shared, kept = [], [], [], [], [], []
            for row, text in enumerate(texts):
                for number, words in _split(text):
                    halves = half_keys(words) if len(words) >= EDIT_WORDS else []
                    flags = sum(1 << i for i, key in enumerate(halves) if shared_half(key))
                    rows.append(row)
                    numbers.append(number)
                    keys.append(line_key(words))
                    short.append(is_short(words))
                    shared.append(flags)
                    kept.append(b" ".join(words).decode("utf-8", "replace") if flags else None)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(pa.array(rows, pa.int64())) for c in ("doc_id", "text_hash")),
                 pa.array(numbers, pa.int32()), _signed(keys), pa.array(short, pa.bool_()), pa.array(shared, pa.int32()), pa.array(kept, pa.string())],
                ["doc_id", "text_hash", "line", "line_key", "short", "shared", "words"])

    schema = schema_with(docs.select("doc_id"), text_hash="long", line="integer", line_key="long", short="boolean", shared="integer", words="string")
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    return stored(rows.mapInArrow(split, schema), "line-dedup-lines")


def _variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [deletion_keys(w.encode().split(b" "), s) for w, s in
                 zip(batch.column("words").to_pylist(), batch.column("shared").to_pylist(), strict=True)]
        if found:
            rows = pa.array(np.repeat(np.arange(len(found)), [len(k) for k, _ in found]))
            yield pa.RecordBatch.from_arrays(
                [_signed(np.concatenate([k for k, _ in found])), pa.array(np.concatenate([r for _, r in found])),
                 batch.column("first").take(rows)], ["key", "role", "first"])


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b = (batch.column(c).to_pylist() for c in ("words", "earlier_words"))
        near = [within_one_edit(x.split(" "), y.split(" ")) for x, y in zip(a, b, strict=True)]
        yield batch.filter(pa.array(near, pa.bool_())).select(["line_key", "earlier"])


def _edited_lines(lines: DataFrame) -> DataFrame:
    """Per line key with an earlier line one edit away: line_key and earlier (its order)."""
    texts = stored(
        lines.filter("words is not null").groupBy("line_key").agg(
            F.min(_order()).alias("first"), F.min("words").alias("words"), F.max("shared").alias("shared")),
        "line-dedup-suspects")
    variants = texts.select("words", "shared", "first").mapInArrow(_variants, "key long, role byte, first decimal(38,0)")
    role, first = F.col("role"), F.col("first")
    meeting = variants.groupBy("key").agg(
        F.min(F.when(role != _DELETED, first)).alias("kept"), F.min(F.when(role != _WHOLE, first)).alias("cut"),
        F.min(first).alias("low"), F.max(first).alias("high")).filter("low < high").drop("low", "high")
    earlier = F.when(role == _WHOLE, F.col("cut")).otherwise(F.col("kept"))
    pairs = variants.join(meeting, "key").select("first", earlier.alias("earlier")).filter("earlier < first").distinct()
    other = texts.select(F.col("first").alias("earlier"), F.col("words").alias("earlier_words"))
    return (
        pairs.join(texts, "first").join(other, "earlier").select("line_key", "earlier", "words", "earlier_words")
        .mapInArrow(_verified, "line_key long, earlier decimal(38,0)")
        .groupBy("line_key").agg(F.min("earlier").alias("earlier"))
    )


def _verdicts(docs: DataFrame) -> DataFrame:
    """doc_id, text_hash, line, kept and short of every line with a word."""
    python_stages(docs.sparkSession)
    lines = _all_lines(docs)
    firsts = lines.groupBy("line_key").agg(F.min(_order()).alias("first"))
    # An edited line is dropped wherever it comes after the line that it resembles. The others
    # are found by their first place, so a line that is everywhere meets in no single task.
    kept = firsts.join(_edited_lines(lines), "line_key", "left_anti").select("first")
    return lines.withColumn("at", _order()).join(kept, F.col("at") == F.col("first"), "left").select(
        "doc_id", "text_hash", "line", F.col("first").isNotNull().alias("kept"), "short")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """One row per line with a word: doc_id, line (from 0), kept and short.

    A line is kept unless an earlier one, by doc_id and line number, has the same words or,
    from EDIT_WORDS words on, all but one edit of them; white space doesn't matter. An
    earlier line counts even if it is dropped itself. short marks lines that texts keep even
    if they repeat, like a heading or an answer. NULL and empty texts have no lines.
    Documents without an id come last; they and rows that repeat a doc_id are ordered by a
    hash of their text. Only rows equal in doc_id and text keep or lose a line together.
    Other columns are ignored.
    """
    return _verdicts(docs).drop("text_hash")


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents without their repeated lines, short ones aside, with all their columns.

    A document that loses its last word this way is dropped. Other texts, NULL ones too,
    stay as they are.
    """
    gone = _verdicts(docs).filter("not kept and not short").groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(
        F.collect_set("line").alias("_gone"))
    # Line numbers are compared as sets: a text may have very many lines.
    numbers = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_gone")
    rest = F.transform(numbers, lambda i: F.get("_lines", i))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    joined = docs.join(gone, same, "left").withColumn("_lines", F.when(F.col("_gone").isNotNull(), F.split("text", "\n"))).withColumn(
        "text", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(rest, "\n")))
    return joined.filter(F.col("_gone").isNull() | F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(*docs.columns)
