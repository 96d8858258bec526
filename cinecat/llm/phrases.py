"""Frequent phrases of each language whose words belong together.

Words are numbered by frequency, so the pairs that fill a corpus have two small numbers. A
table of pairs is cut into square tiles: the few tiles near the origin are dense and counted
at direct addresses, one array cell a pair; all others are sparse and counted by sorting.

Three steps repeat for phrases of two words, then of three, and so on:

1. Each block of text counts its own pairs of (phrase so far, next word) in tiles.
2. Spark adds up the blocks' counts. A frequent word or pair arrives once a block, however
   often it occurs, so none is hot.
3. Pairs that are frequent enough are numbered by frequency in turn, and their numbers go
   back to the blocks that have them. A longer phrase is never more frequent than its parts,
   so nothing is lost by following the frequent ones only.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinecat.llm.common import lean, numbered, python_stages, stored, text_batches

#: Words in a block, except that texts stay whole.
BLOCK_WORDS = 1_000_000
#: Numbers on a tile's side, and tiles on a side of the square that may hold dense ones.
SIDE, NEAR = 512, 8
#: A tile is dense from this share of filled cells.
DENSE = 1 / 8
#: Rows of a ranking are first cut within so many parts of a language.
RANKING_PARTS = 64

_UPPER, _BREAKS = bytes(range(65, 91)), b".,;:!?\x0b\x0c\r"
#: Lower-cases A-Z, makes every mark that ends a piece a line feed, and a tab a space.
_PLAIN = bytes.maketrans(_UPPER + _BREAKS + b"\t", _UPPER.lower() + b"\n" * len(_BREAKS) + b" ")
_TOKENS = re.compile(rb"\n|[^ \n]+").findall


def _blocks(docs: DataFrame) -> DataFrame:
    """Texts as numbers: per block and language its words, their counts, and which stands where.

    Place 0 is the end of a piece.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def fresh():
            index = defaultdict()
            index.default_factory = index.__len__
            index[b"\n"]
            return index, []

        def finish():
            nonlocal block
            names = sorted(texts)
            words, counts, places = [], [], []
            for name in names:
                index, runs = texts[name]
                flat = np.concatenate(runs)
                words.append([w.decode() for w in index])
                counts.append(np.bincount(flat, minlength=len(index)))
                places.append(flat.astype("<u4").tobytes())
            blocks = range(block, block + len(names))
            block += len(names)
            return pa.RecordBatch.from_arrays(
                [pa.array(blocks, pa.int64()), pa.array(names, pa.string()), pa.array([int(c[1:].sum()) for c in counts], pa.int64()),
                 pa.array(words, pa.list_(pa.string())), pa.array(counts, pa.list_(pa.int64())), pa.array(places, pa.binary())],
                ["block", "lang", "n", "words", "counts", "places"])

        block, size, texts = TaskContext.get().partitionId() << 32, 0, defaultdict(fresh)
        for batch, values in text_batches(batches):
            for lang, text in zip(batch.column("lang").to_pylist(), values, strict=True):
                index, runs = texts[lang]
                tokens = _TOKENS(text.encode().translate(_PLAIN) + b"\n")
                runs.append(np.fromiter(map(index.__getitem__, tokens), np.uint32, len(tokens)))
                size += len(tokens)
                if size >= BLOCK_WORDS:
                    yield finish()
                    size, texts = 0, defaultdict(fresh)
        if texts:
            yield finish()

    rows = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    return stored(rows.mapInArrow(
        read, "block long, lang string, n long, words array<string>, counts array<long>, places binary"), "phrase-blocks")


def count_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of two rows of numbers, and how often each occurs."""
    found, rest = [], np.ones(len(left), bool)
    near = np.flatnonzero((left < SIDE * NEAR) & (right < SIDE * NEAR))
    tiles = left[near] // SIDE * NEAR + right[near] // SIDE
    for tile in np.flatnonzero(np.bincount(tiles, minlength=1) >= SIDE * SIDE * DENSE):
        here = near[tiles == tile]
        rest[here] = False
        cells = np.bincount(left[here] % SIDE * SIDE + right[here] % SIDE)
        filled = np.flatnonzero(cells)
        found.append((tile // NEAR * SIDE + filled // SIDE, tile % NEAR * SIDE + filled % SIDE, cells[filled]))
    if rest.any():
        width = int(right.max()) + 1
        pairs, counts = np.unique(left[rest] * width + right[rest], return_counts=True)
        found.append((pairs // width, pairs % width, counts))
    return tuple(np.concatenate(column) for column in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 3


def _followed(phrases: np.ndarray, words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places where a phrase of `length` words is followed by a word, with both numbers."""
    phrases, words = phrases[:len(phrases) - length], words[length:]
    places = np.flatnonzero((phrases >= 0) & (words >= 0))
    return places, phrases[places], words[places]


def _frequent(counts: DataFrame, key: list[str], min_count: int) -> DataFrame:
    """The blocks' counts of keys that occur min_count times in all; a is how often."""
    total = F.sum("n").over(Window.partitionBy(*key)).alias("a")
    return stored(counts.select("*", total).filter(F.col("a") >= min_count).drop("n"), "phrase-counts")


def _named_words(blocks: DataFrame, listed: DataFrame, words: DataFrame) -> DataFrame:
    """Each block's text as word numbers; -1 for rare words and the ends of pieces."""
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in lean(batches):
            texts = []
            for places, size, known in zip(*(batch.column(c) for c in ("places", "size", "known")), strict=True):
                numbers = np.full(size.as_py(), -1, "<i8")
                numbers[known.values.field("place").to_numpy()] = known.values.field("id").to_numpy()
                texts.append(numbers[np.frombuffer(places.as_py(), "<u4")].tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("block"), pa.array(texts, pa.binary())], ["block", "words"])

    known = listed.join(words, ["lang", "phrase"]).groupBy("block").agg(F.collect_list(F.struct("place", "id")).alias("known"))
    return stored(blocks.select("block", "places", F.size("words").alias("size")).join(known, "block").mapInArrow(
        name, "block long, words binary"), "phrase-texts")


def _longer(phrases: np.ndarray, words: np.ndarray, known: pa.Scalar, length: int) -> np.ndarray:
    """The numbers of phrases one word longer, by the block's table of (left, right, id)."""
    longer = np.full(len(phrases), -1, "<i8")
    places, left, right = _followed(phrases, words, length)
    if known.is_valid and len(places):
        width = int(right.max()) + 1
        first, second, ids = (known.values.field(c).to_numpy() for c in ("left", "right", "id"))
        pairs = first * width + second
        order = np.argsort(pairs)
        wanted = left * width + right
        at = order[np.minimum(np.searchsorted(pairs, wanted, sorter=order), len(pairs) - 1)]
        longer[places] = np.where((first[at] == left) & (second[at] == right), ids[at], -1)
    return longer


def _pairs(texts: DataFrame, length: int) -> DataFrame:
    """Counts of (phrase of `length` words, next word) in each block."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in lean(batches):
            for row in range(batch.num_rows):
                words = phrases = np.frombuffer(batch.column("words")[row].as_py(), "<i8")
                for shorter in range(1, length):
                    phrases = _longer(phrases, words, batch.column(f"known{shorter}")[row], shorter)
                _, left, right = _followed(phrases, words, length)
                if len(left):
                    # Counting from the block's most frequent numbers puts its dense tiles at the origin.
                    first, second = left.min(), right.min()
                    left, right, counts = count_pairs(left - first, right - second)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(left), batch.column("block")[row].as_py())), pa.array(left + first),
                         pa.array(right + second), pa.array(counts)], ["block", "left", "right", "n"])

    return texts.mapInArrow(count, "block long, left long, right long, n long")


def frequent_phrases(docs: DataFrame, max_words: int, min_count: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Phrases of up to max_words words that occur min_count times or more.

    Returns the phrases (ids, the numbers of their words; a, the occurrences; lang for single
    words), the words (id, word), and each language's total of words (lang, n).
    """
    python_stages(docs.sparkSession)
    blocks = _blocks(docs)
    listed = blocks.select("block", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "word")).filter("place > 0")
    listed = _frequent(listed.select("block", "lang", "place", F.col("word.words").alias("phrase"), F.col("word.counts").alias("n")),
                       ["lang", "phrase"], min_count)
    words = numbered(listed.select("lang", "phrase", "a").distinct(), [F.col("lang"), F.desc("a"), F.col("phrase")]).withColumnRenamed("rank", "id")
    texts = _named_words(blocks, listed, words.select("lang", "phrase", "id"))
    phrases = words.select("id", F.array("id").alias("ids"), "a", "lang")
    found = phrases.drop("id")
    for length in range(1, max_words):
        pairs = _pairs(texts, length)
        if length + 1 < max_words:
            pairs = _frequent(pairs, ["left", "right"], min_count)
            frequent = pairs.select("left", "right", "a").distinct()
        else:
            frequent = pairs.groupBy("left", "right").agg(F.sum("n").alias("a")).filter(F.col("a") >= min_count)
        frequent = numbered(frequent, [F.desc("a"), F.col("left"), F.col("right")]).withColumnRenamed("rank", "id")
        start = F.array("left")
        spelled = frequent
        if length > 1:
            spelled, start = frequent.join(phrases.select(F.col("id").alias("left"), "ids"), "left"), F.col("ids")
        phrases = spelled.select("id", F.concat(start, F.array("right")).alias("ids"), "a", F.lit(None).cast("string").alias("lang"))
        found = found.unionByName(phrases.drop("id"))
        if length + 1 < max_words:
            known = pairs.join(frequent.select("left", "right", "id"), ["left", "right"]).groupBy("block").agg(
                F.collect_list(F.struct("left", "right", "id")).alias(f"known{length}"))
            texts = texts.join(known, "block")
    return found, words.select("id", F.col("phrase").alias("word")), blocks.groupBy("lang").agg(F.sum("n").alias("n"))


def collocations(docs: DataFrame, max_words: int = 3, min_count: int = 10, covered: int = 50, top: int = 2000) -> DataFrame:
    """Each language's phrases whose words occur together more than apart, best first.

    A phrase is cut in two where it holds together least: its score is a million times
    a * a / (l * r), with a, l and r the occurrences of the phrase and its two parts, rounded
    down. A phrase inside a longer frequent one that has at least `covered` percent of its
    occurrences is left out. Returns the first `top` phrases of each language: lang, rank,
    phrase, a, l, r, n (all words of the language) and score.

    Pieces end at punctuation and line ends; A-Z are lower-cased. NULL texts have no words, a
    NULL lang is `und`, repeated rows count each time, and texts without frequent words, like
    an empty table, give no rows. Ties go to more occurrences, then to the phrase in byte order.
    """
    found, words, totals = frequent_phrases(docs, max_words, min_count)
    longer = found.filter("size(ids) > 1").drop("lang")

    inside = longer.filter("size(ids) > 2").select(F.col("a").alias("most"), F.explode(F.expr(
        "flatten(transform(sequence(2, size(ids) - 1), m -> transform(sequence(1, size(ids) - m + 1), s -> slice(ids, s, m))))")).alias("ids"))
    inside = inside.groupBy("ids").agg(F.max("most").alias("most"))
    kept = longer.join(inside, "ids", "left").filter(F.expr(f"most is null or 100 * most < {covered} * a"))

    cuts = kept.select("ids", "a", F.explode(F.expr("sequence(1, size(ids) - 1)")).alias("k"))
    cuts = cuts.select("*", F.expr("slice(ids, 1, k)").alias("first"), F.expr("slice(ids, k + 1, size(ids))").alias("rest"))
    cuts = cuts.join(found.select(F.col("ids").alias("first"), F.col("a").alias("l"), "lang"), "first").join(
        found.select(F.col("ids").alias("rest"), F.col("a").alias("r")), "rest")
    exact = "cast({} as decimal(15, 0))".format
    cuts = cuts.withColumn("score", F.expr(f"(1000000 * {exact('a')} * {exact('a')}) div ({exact('l')} * {exact('r')})"))
    # The cut after the first word names the language.
    scored = cuts.groupBy("ids", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"), F.max("lang").alias("lang")).select(
        "lang", "ids", "a", "cut.l", "cut.r", "cut.score", F.pmod(F.hash("ids"), F.lit(RANKING_PARTS)).alias("part"))

    # Only phrases that can be among the first are spelled out, ties included.
    order = [F.desc("score"), F.desc("a")]
    for within in (["lang", "part"], ["lang"]):
        scored = scored.withColumn("rank", F.rank().over(Window.partitionBy(*within).orderBy(*order))).filter(F.col("rank") <= top)
    spelled = scored.select("lang", "ids", "a", "l", "r", "score", F.posexplode("ids").alias("place", "id")).join(words, "id").groupBy(
        "lang", "ids", "a", "l", "r", "score").agg(F.sort_array(F.collect_list(F.struct("place", "word"))).alias("words"))
    spelled = spelled.withColumn("phrase", F.array_join("words.word", " "))
    best = spelled.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase"))).filter(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
