"""Toxicity scores from a convolutional text classifier.

Words are hashed into an embedding table; filters of several widths slide over the
embeddings, each filter keeps its largest response over the whole text (max pooling), and a
logistic layer turns the responses into a probability. A text of any length is read whole,
because pooling doesn't depend on length.

The network is trained in numpy on a bounded sample of labelled documents. Two parts of the
model come from all labelled documents instead: the first embedding dimension starts as the
smoothed log-odds of a word's document counts in both classes, and the rejection thresholds
of the languages are read off score histograms.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinecat.llm.common import gather_runs, python_stages, starts_of, stored, text_batches

BITS = 20
MASK = (1 << BITS) - 1
#: Bucket of the padding behind every text; no word hashes to it.
PAD = 1 << BITS
WIDTHS = (1, 2, 3)
FILTERS = 6
DIMS = 6
#: What is learnt from labels comes from at most this many documents, chosen by a hash of their id.
LABELLED_DOCS = 50_000
#: The network is fitted on at most this many of them. Those with more words than this are left
#: to the word statistics, so that the driver's memory is bounded.
SAMPLE_DOCS = 8_000
SAMPLE_WORDS = 2_000
#: A word bucket is informative once this many labelled documents contain it.
MIN_DOCS = 4
EPOCHS = 6
LANGUAGE_ROWS = 50

_TOKENS = re.compile(rb"[0-9a-z\x80-\xff]+").findall


def word_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of the lower-cased words of all texts end to end, and words per text."""
    words = [_TOKENS(t.lower().encode("utf-8", "replace")) for t in texts]
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    flat = np.fromiter((crc32(w) for ws in words for w in ws), np.uint32, int(lengths.sum()))
    return flat & np.uint32(MASK), lengths


def padded(buckets: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Append padding to every text so that each has a full window at every word."""
    pads = max(WIDTHS)
    starts = starts_of(lengths + pads)
    out = np.full(starts[-1], PAD, np.int64)
    out[gather_runs(starts[:-1], lengths)] = buckets
    return out, starts


@dataclass
class TextCnn:
    """The classifier's weights, with one convolution per filter width."""

    embeddings: np.ndarray
    convolutions: list[np.ndarray]
    biases: list[np.ndarray]
    output: np.ndarray
    offset: float = -2.0
    thresholds: dict[str | None, float] = field(default_factory=dict)

    @classmethod
    def start(cls, log_odds: np.ndarray, seed: int = 7) -> TextCnn:
        rng = np.random.default_rng(seed)
        embeddings = rng.normal(0, 0.05, (len(log_odds), DIMS)).astype(np.float32)
        embeddings[log_odds == 0] = 0
        embeddings[:, 0] = log_odds
        kernels, biases = [], []
        for width in WIDTHS:
            kernel = rng.normal(0, 0.1, (width, DIMS, FILTERS)).astype(np.float32)
            kernel[:, 0] = np.abs(kernel[:, 0]) + 0.5 / width
            kernels.append(kernel)
            biases.append(np.zeros(FILTERS, np.float32))
        return cls(embeddings, kernels, biases, np.full(FILTERS * len(WIDTHS), 0.1, np.float32))

    def pooled(self, words: np.ndarray, starts: np.ndarray, where: bool = False):
        """Largest response of each filter in each text, and its position if asked for."""
        vectors = np.concatenate([self.embeddings[words], np.zeros((max(WIDTHS), DIMS), np.float32)])
        best, at = [], []
        for kernel, bias in zip(self.convolutions, self.biases, strict=True):
            response = sum(vectors[j:len(words) + j] @ kernel[j] for j in range(len(kernel))) + bias
            best.append(np.maximum.reduceat(response, starts[:-1]))
            if where:
                at.append(np.stack([s + response[s:e].argmax(0) for s, e in zip(starts, starts[1:], strict=False)]))
        return np.maximum(np.concatenate(best, 1), 0), at

    def scores(self, buckets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        if not len(lengths):
            return np.zeros(0)
        features, _ = self.pooled(*padded(buckets, lengths))
        return 1 / (1 + np.exp(-np.clip(features @ self.output + self.offset, -30, 30).astype(np.float64)))


def train(model: TextCnn, texts: list[np.ndarray], labels: np.ndarray, epochs: int = EPOCHS, seed: int = 7) -> TextCnn:
    """Fit all weights by Adagrad on the log-loss; gradients flow through the pooled maxima."""
    rng = np.random.default_rng(seed)
    params = [*model.convolutions, *model.biases, model.output]
    memory = [np.full_like(p, 1e-2) for p in params]
    seen = np.full(len(model.embeddings), 1e-2, np.float32)
    offset_memory, rate, decay = 1e-2, 0.05, 1e-4
    for _ in range(epochs if len(texts) else 0):
        order = rng.permutation(len(texts))
        for chunk in np.array_split(order, max(1, len(order) // 32)):
            words, starts = padded(np.concatenate([texts[i] for i in chunk]), np.array([len(texts[i]) for i in chunk]))
            features, at = model.pooled(words, starts, where=True)
            error = (1 / (1 + np.exp(-np.clip(features @ model.output + model.offset, -30, 30))) - labels[chunk])
            error = (error / len(chunk)).astype(np.float32)
            back = error[:, None] * model.output * (features > 0)
            grads, words = [], np.append(words, [PAD] * max(WIDTHS))
            for k, (kernel, places) in enumerate(zip(model.convolutions, at, strict=True)):
                part = back[:, k * FILTERS:(k + 1) * FILTERS]
                ids = words[places[:, :, None] + np.arange(len(kernel))]
                grads.append(np.einsum("bf,bfjd->jdf", part, model.embeddings[ids]) + decay * kernel)
                # A word that no filter singled out keeps its embedding.
                step = np.einsum("bf,jdf->bfjd", part, kernel)
                touched, inverse = np.unique(ids, return_inverse=True)
                change = np.zeros((len(touched), DIMS), np.float32)
                np.add.at(change, inverse.ravel(), step.reshape(-1, DIMS))
                informative = model.embeddings[touched, 0] != 0
                touched, change = touched[informative], change[informative]
                seen[touched] += (change**2).mean(1)
                model.embeddings[touched] -= rate * change / np.sqrt(seen[touched])[:, None]
            grads += [back[:, k * FILTERS:(k + 1) * FILTERS].sum(0) for k in range(len(WIDTHS))]
            grads.append(features.T @ error)
            for p, g, m in zip(params, grads, memory, strict=True):
                m += g**2
                p -= rate * g / np.sqrt(m)
            offset_memory += float(error.sum()) ** 2
            model.offset -= rate * float(error.sum()) / offset_memory**0.5
    return model


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in text_batches(batches):
        buckets, lengths = word_buckets(texts)
        ends = starts_of(lengths)
        packed = [buckets[a:b].tobytes() for a, b in zip(ends, ends[1:], strict=False)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), pa.array(packed, pa.binary())],
                                         ["doc_id", "label", "words"])


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per word bucket, the documents of each class that contain it, summed over a task."""
    counts = np.zeros((2, PAD), np.int64)
    for batch in batches:
        for words, label in zip(batch.column("words").to_pylist(), batch.column("label").to_pylist(), strict=True):
            counts[label, np.unique(np.frombuffer(words, np.uint32))] += 1
    found = np.flatnonzero(counts.any(0))
    yield pa.RecordBatch.from_arrays([pa.array(found), *map(pa.array, counts[:, found])], ["bucket", "clean", "toxic"])


def _known(labels: DataFrame) -> DataFrame:
    """Each labelled document's id once, with its label."""
    return labels.filter("doc_id is not null and label in (0, 1)").groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))


def _labelled_words(docs: DataFrame, known: DataFrame, size: int) -> DataFrame:
    """Word buckets of at most `size` labelled documents: doc_id, label, words.

    A bound on the hash of the ids leaves few more than `size` of them before they are
    sorted, and only their ids and labels are sent around, so no text is shuffled.
    """
    python_stages(docs.sparkSession)
    key = F.xxhash64("doc_id")
    share = min(1.0, 1.2 * size / max(known.count(), 1))
    chosen = known.filter(key <= min(int(2**64 * share) - 2**63, 2**63 - 1)).orderBy(key, "doc_id").limit(size)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return stored(texts.mapInArrow(_hashed, texts.drop("text").schema.add("words", "binary")), "toxicity-labelled")


def fit(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> TextCnn:
    """Train on the documents (doc_id, lang, text) that labels (doc_id, label 0 or 1) covers.

    Other labels, NULL ids and labels without a document are ignored; a document labelled
    twice is toxic if any label says so. Without labelled documents the model scores every
    text alike, at a low score.
    """
    known = _known(labels)
    labelled = _labelled_words(docs, known, max(LABELLED_DOCS, sample_docs))
    counts = labelled.select("words", "label").mapInArrow(_document_counts, "bucket long, clean long, toxic long")
    totals = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    frequent = counts.groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).filter(
        F.col("clean") + F.col("toxic") >= MIN_DOCS).toArrow()
    log_odds = np.zeros(PAD + 1, np.float32)
    share = (totals.get(1, 0) + 1) / (sum(totals.values()) + 2)
    toxic, clean = (frequent[c].to_numpy().astype(np.float64) for c in ("toxic", "clean"))
    log_odds[frequent["bucket"].to_numpy()] = np.log((toxic + 3 * share) / (clean + 3 * (1 - share))) - np.log(
        share / (1 - share))
    sample = labelled.filter(F.length("words") <= 4 * SAMPLE_WORDS).orderBy(
        F.xxhash64("doc_id"), "doc_id", "words").limit(sample_docs).select("words", "label").toArrow()
    texts = [np.frombuffer(w, np.uint32) for w in sample["words"].to_pylist()]
    model = train(TextCnn.start(log_odds), texts, sample["label"].to_numpy().astype(np.float32))
    scored = _scored(docs.select("doc_id", "lang", "text"), model).filter("doc_id is not null")
    model.thresholds = calibrate(scored.join(known, "doc_id"))
    return model


def calibrate(scored: DataFrame, bins: int = 200) -> dict[str | None, float]:
    """Per language, the threshold with the best F1 over all its labelled documents.

    Where a range of thresholds does equally well, the middle of it is taken.
    The key None holds the threshold of all languages together, used for languages with
    too few labelled documents and for NULL. Only one count per language, label and score
    bin reaches the driver.
    """
    binned = scored.groupBy("lang", "label", F.floor(F.col("score") * (bins - 1)).cast("int").alias("bin")).count()
    by_lang: dict[str | None, np.ndarray] = {None: np.zeros((2, bins))}
    for r in binned.collect():
        by_lang[None][r["label"], r["bin"]] += r["count"]
        if r["lang"] is not None:
            by_lang.setdefault(r["lang"], np.zeros((2, bins)))[r["label"], r["bin"]] += r["count"]
    out = {}
    for lang, counts in by_lang.items():
        clean, toxic = counts[:, ::-1].cumsum(1)[:, ::-1]
        if counts.sum() >= LANGUAGE_ROWS and toxic[0]:
            f1 = 2 * toxic / (toxic + clean + toxic[0])
            best = np.flatnonzero(f1 >= f1.max() - 0.005)
            out[lang] = float(best.mean() / (bins - 1))
    return {None: 0.5} | out


def _scored(rows: DataFrame, model: TextCnn) -> DataFrame:
    """Replace the text of rows by its score."""
    shared = rows.sparkSession.sparkContext.broadcast(model)  # one embedding table of fixed size

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_batches(batches):
            rest = batch.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(shared.value.scores(*word_buckets(texts)))],
                                             [*rest.schema.names, "score"])

    return rows.mapInArrow(score, rows.drop("text").schema.add("score", "double"))


def score_toxicity(docs: DataFrame, model: TextCnn) -> DataFrame:
    """Score every document: doc_id, lang, score (0 to 1) and toxic by its language's threshold.

    The score depends on the text alone; NULL and empty texts get the score of a text without
    words. Repeated rows are scored alike, and other columns are ignored.
    """
    python_stages(docs.sparkSession)
    scored = _scored(docs.select("doc_id", "lang", "text"), model)
    return scored.withColumn("toxic", F.col("score") >= language_threshold("lang", model))


def language_threshold(lang: str, model: TextCnn) -> Column:
    pairs = [F.lit(x) for k, v in model.thresholds.items() if k is not None for x in (k, v)]
    general = F.lit(model.thresholds[None])
    return F.coalesce(F.element_at(F.create_map(*pairs), F.col(lang)), general) if pairs else general


def drop_toxic(docs: DataFrame, model: TextCnn) -> DataFrame:
    """The documents that aren't toxic, with all their columns, scored in the same pass."""
    python_stages(docs.sparkSession)
    # All columns travel as one, so none of them can have the name of another.
    scored = _scored(docs.select(F.struct(*docs.columns).alias("document"), "lang", "text"), model)
    return scored.filter(F.col("score") < language_threshold("lang", model)).select("document.*")
