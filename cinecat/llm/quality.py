"""Quality rules, with an isolation forest over the rules' statistics.

Each text is read once for its rule statistics. Two fixed rules reject texts that are short
or that repeat themselves. The forest judges the rest: random splits over the statistics
single out an unusual document after few steps, so a short path marks an anomaly. How short
is too short is calibrated on all labelled documents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinecat.llm.common import python_stages, sampled, schema_with, stored, text_batches

#: Texts of fewer words, or with a larger share of repeated ones, fail the fixed rules.
MIN_WORDS = 50
MAX_REPEATED = 0.5
#: The forest: trees, and documents that each tree splits.
TREES = 200
TREE_ROWS = 256
#: Share of the acceptable labelled documents that the threshold may reject.
MAX_LOSS = 0.005

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_exclaimed")
_SPACE = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"


def repeated_words(words: list[bytes]) -> int:
    """Words that stand in a window of three words which the text has twice or more."""
    if len(words) < 4:
        return 0
    index: dict[bytes, int] = defaultdict()
    index.default_factory = index.__len__
    ids = np.fromiter(map(index.__getitem__, words), np.int64, len(words))
    n = len(index)
    pairs = ids[:-1] * n + ids[1:]
    if n > 1 << 20:  # keep three numbers in 63 bits
        pairs, n = np.unique(pairs, return_inverse=True)[1], len(words)
    _, inverse, counts = np.unique(pairs[:-1] * len(index) + ids[2:], return_inverse=True, return_counts=True)
    again = np.concatenate([counts[inverse] > 1, [False, False]])
    again[2:] |= again[:-2] | again[1:-1]
    again[1] |= again[0]
    return int(again.sum())


def text_counts(text: str) -> tuple[int, ...]:
    """The rule statistics of a text, in the order of COUNTS."""
    data = text.encode("utf-8", "replace")
    words = data.split()
    if not words:
        return (0,) * len(COUNTS)
    lines = [line for line in data.split(b"\n") if line.strip(_SPACE)]
    spaces = len(data) - sum(map(len, words))
    return (len(words), len(text) - spaces, len(data) - len(data.translate(None, _SYMBOLS)), len(lines) - len(set(lines)),
            repeated_words(words), sum(word.isupper() for word in words), data.count(b"!"))


def rule_statistics(docs: DataFrame) -> DataFrame:
    """doc_id, the counts of COUNTS and base_failed for every text; NULL texts have no words."""
    python_stages(docs.sparkSession)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_batches(batches):
            rows = np.array([text_counts(t) for t in texts], np.int64).reshape(-1, len(COUNTS))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, rows.T)], ["doc_id", *COUNTS])

    schema = docs.select("doc_id").schema
    for name in COUNTS:
        schema = schema.add(name, "long")
    short, repeats = F.col("n_words") < MIN_WORDS, F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words")
    return docs.select("doc_id", "text").mapInArrow(counted, schema).withColumn("base_failed", short | repeats)


def features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Characters a word, and symbols, words in capitals and exclamation marks a word in tenths.

    Averages keep a text's length from making it unusual, and coarse steps keep the forest from
    splitting ordinary texts by differences that mean nothing.
    """
    words = np.maximum(counts["n_words"], 1).astype(np.float64)
    shares = [np.round(np.minimum(counts[c] / words, 1), 1) for c in ("n_symbols", "n_upper", "n_exclaimed")]
    return np.stack([np.round(counts["word_chars"] / words), *shares], 1)


class IsolationForest:
    """Trees of random splits; each array holds one row per tree, with nodes in heap order."""

    def __init__(self, sample: np.ndarray, trees: int = TREES, tree_rows: int = TREE_ROWS, seed: int = 11):
        rng = np.random.default_rng(seed)
        tree_rows = min(tree_rows, len(sample))
        self.depth = max(1, int(np.ceil(np.log2(max(tree_rows, 2)))))
        nodes = 2 ** (self.depth + 1)
        self.column, self.split = np.zeros((trees, nodes), np.int8), np.full((trees, nodes), np.inf)
        self.path = np.zeros((trees, nodes))
        for tree in range(trees if len(sample) else 0):
            self._grow(rng, tree, sample[rng.choice(len(sample), tree_rows, False)], 1, 0)
        self.scale = float(self._left(np.array([tree_rows]))[0]) or 1.0

    @staticmethod
    def _left(rows: np.ndarray) -> np.ndarray:
        """Mean path length of a search among so many rows."""
        n = np.maximum(rows, 2).astype(np.float64)
        return np.where(rows < 2, 0.0, np.where(rows == 2, 1.0, 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n))

    def _grow(self, rng: np.random.Generator, tree: int, rows: np.ndarray, node: int, depth: int) -> None:
        spread = np.flatnonzero(rows.max(0) > rows.min(0)) if len(rows) > 1 else []
        if depth == self.depth or not len(spread):
            # Rows that end early go left all the way down, so the leaf's path is set there.
            while 2 * node < self.path.shape[1]:
                node *= 2
            self.path[tree, node] = depth + float(self._left(np.array([len(rows)]))[0])
            return
        column = rng.choice(spread)
        split = rng.uniform(rows[:, column].min(), rows[:, column].max())
        self.column[tree, node], self.split[tree, node] = column, split
        right = rows[:, column] > split
        self._grow(rng, tree, rows[~right], 2 * node, depth + 1)
        self._grow(rng, tree, rows[right], 2 * node + 1, depth + 1)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly of each row, from 0 to 1; usual rows lie below 0.5."""
        total = np.zeros(len(rows))
        at = np.arange(len(rows))
        for column, split, path in zip(self.column, self.split, self.path, strict=True):
            node = np.ones(len(rows), np.int64)
            for _ in range(self.depth):
                node = 2 * node + (rows[at, column[node]] > split[node])
            total += path[node]
        return 2.0 ** (-total / (len(self.path) * self.scale))


def with_anomaly(statistics: DataFrame, forest: IsolationForest) -> DataFrame:
    """Add the forest's score to each row of statistics."""
    shared = statistics.sparkSession.sparkContext.broadcast(forest)  # of fixed size

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = shared.value.scores(features({c: batch.column(c).to_numpy() for c in COUNTS}))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], [*batch.schema.names, "anomaly"])

    return statistics.mapInArrow(scored, schema_with(statistics, anomaly="double"))


def anomaly_threshold(scored: DataFrame, labels: DataFrame, max_loss: float = MAX_LOSS, bins: int = 1000) -> float:
    """The lowest score that rejects at most max_loss of the acceptable labelled documents.

    labels has doc_id and label, 1 for acceptable. Only counts per bin reach the driver.
    Without acceptable documents nothing is rejected.
    """
    good = scored.filter("not base_failed").join(labels.filter("label = 1").select("doc_id").distinct(), "doc_id")
    counts = np.zeros(bins + 1)
    for row in good.groupBy(F.floor(F.col("anomaly") * bins).alias("bin")).count().collect():
        counts[row["bin"]] = row["count"]
    if not counts.any():
        return 1.0
    above = counts[::-1].cumsum()[::-1]
    return float(np.flatnonzero(above <= max_loss * counts.sum())[0] / bins) if above[-1] <= max_loss * counts.sum() else 1.0


def judge_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = TREES * TREE_ROWS) -> DataFrame:
    """One row per document: doc_id, the counts of COUNTS, base_failed, anomaly and kept.

    The forest is grown on at most sample_rows documents that pass the fixed rules, chosen by
    a hash of their statistics; its threshold is calibrated on all rows of labels (doc_id,
    label 0 or 1). NULL and empty texts fail the fixed rules. Repeated rows each get a row;
    other columns are ignored.
    """
    statistics = stored(rule_statistics(docs), "quality-statistics")
    sample = sampled(statistics.filter("not base_failed"), F.xxhash64("doc_id", *COUNTS), sample_rows).select(*COUNTS).toArrow()
    forest = IsolationForest(features({c: sample[c].to_numpy() for c in COUNTS}))
    scored = stored(with_anomaly(statistics, forest), "quality-scores")
    threshold = anomaly_threshold(scored, labels)
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") < threshold))
