"""Personal data in texts: patterns, and a skip-chain conditional random field for the rest.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers. What they miss
is often a mention that the same document holds in a form they know: a number without its
plus sign, or one broken by punctuation. So words with a digit or '@' become the nodes of a
random field. Words next to each other are linked, and so are distant words with the same
letters and digits. Loopy message passing carries what is known along these links, which
keeps the labels of an entity consistent across its document; confident words become spans.

The field's weights are fitted on a bounded sample of documents, labelled by the patterns.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinecat.llm.common import python_stages, sampled, text_batches

KINDS = ("email", "ip", "card", "phone")
#: Documents that the field is fitted on at most, and the number of their words that is enough.
SAMPLE, SAMPLE_WORDS = 6_000, 500_000
#: Probability from which on a word becomes a span.
CONFIDENT = 0.9
ROUNDS = 10
#: Links added to the counts of every pair of labels.
SMOOTHING = 5

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(\.[A-Za-z0-9-]++)+")
# A run of digits is tried from its start only, as later starts fail alike.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_SIGN = re.compile(r"[0-9@]")
_CANDIDATE = re.compile(r"[0-9@][^\x20\x09-\x0D]*")
_WHITE = " \n\t\r\v\f"
_EDGES = " \"'()[]{}<>,;:.!?=*"
_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)

Span = tuple[int, int, int]  # kind, start, end


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    numbers = [ord(d) - 48 for d in reversed(digits)]
    return (sum(numbers[::2]) + sum(_DOUBLED[n] for n in numbers[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of a local part, '@' and a dotted domain, found from each '@' backwards."""
    free, at = 0, text.find("@")
    while at >= 0:
        first = at
        while first > free and _LOCAL.match(text[first - 1]):
            first -= 1
        found = _DOMAIN.match(text, at) if first < at else None
        if found:
            yield first, found.end()
        free = found.end() if found else at + 1
        at = text.find("@", free)


def pattern_spans(text: str) -> list[Span]:
    """All matches of the patterns, by kind and position."""
    if not _SIGN.search(text):
        return []
    out = [(0, *span) for span in _emails(text)]
    out += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := m[0].replace(" ", "").replace("-", "")) <= 19 and luhn(digits):
            out.append((2, *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= sum(map(m[0].count, "0123456789")) <= 15:
            out.append((3, *m.span()))
    return out


SHAPES = 256
_FLAGS = 16


def _describe(word: str) -> tuple[int, list[bool]]:
    """A hash of the word's shape, and flags of what it holds."""
    digits = sum(map(str.isdigit, word))
    shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"\d+", lambda m: str(min(len(m[0]), 9)), word[:64]))
    flags = [True, "@" in word, word[0] == "+", word.count(".") == 3, "(" in word, "-" in word, "=" in word,
             bool(re.search(r"[^\W\d_]", word)), digits < 3, digits == 3, digits == 4, 5 <= digits < 9, 9 <= digits < 13,
             13 <= digits < 20, digits >= 20, word.isalnum()]
    return crc32(shape.encode("utf-8", "replace")) % SHAPES, flags


@dataclass
class Graph:
    """Candidate words of some documents, and the links among them."""

    words: list[tuple[int, int, int]] = field(default_factory=list)  # document, start, end
    shapes: list[int] = field(default_factory=list)
    flags: list[list[bool]] = field(default_factory=list)
    known: list[int] = field(default_factory=list)  # 0: nothing, else 1 + kind
    links: list[tuple[int, int, int]] = field(default_factory=list)  # word, word, distant

    def add(self, document: int, text: str, spans: list[Span]) -> None:
        """Add a document with the spans that its patterns gave."""
        taken = sorted((start, end, kind) for kind, start, end in spans)
        ends = np.maximum.accumulate([end for _, end, _ in taken]).tolist() if taken else []
        before, last = 0, {}
        for found in _CANDIDATE.finditer(text):
            start = max(before - 1, *(text.rfind(c, before, found.start()) for c in _WHITE)) + 1
            word, node = text[start:found.end()], len(self.words)
            at = bisect_left(ends, start + 1)  # the first span that ends behind the word's start
            hit = next((kind + 1 for s, e, kind in taken[at:at + len(KINDS)] if s < found.end() and e > start), 0)
            shape, flags = _describe(word)
            if node and self.words[-1][0] == document and not text[self.words[-1][2]:start].strip(_WHITE):
                self.links.append((node - 1, node, 0))
            core = "".join(filter(str.isalnum, word)).lower()
            number = "".join(filter(str.isdigit, word))
            for key in {core, number} if len(number) > 6 else {core} if len(core) > 6 else ():
                if key in last:  # each mention is linked to the one before it
                    self.links.append((last[key], node, 1))
                last[key] = node
            self.words.append((document, start, found.end()))
            self.shapes.append(shape)
            self.flags.append(flags)
            self.known.append(hit)
            before = found.end()


@dataclass
class Field:
    """Weights of shapes and flags per label, and what linked labels have in common."""

    shapes: np.ndarray
    flags: np.ndarray
    links: np.ndarray  # neighbours and distant words: label by label

    def probabilities(self, graph: Graph) -> np.ndarray:
        """Each word's probability of every label, after some rounds of message passing."""
        own = self.shapes[graph.shapes] + np.array(graph.flags, float) @ self.flags
        known = np.array(graph.known)
        own[known > 0] = -20
        own[known > 0, known[known > 0]] = 0
        if graph.links:
            a, b, kind = np.array(graph.links).T
            source, target, kind = np.concatenate([a, b]), np.concatenate([b, a]), np.concatenate([kind, kind])
            back = np.roll(np.arange(len(source)), len(a))
            message = np.zeros((len(source), own.shape[1]))
            for _ in range(ROUNDS):
                belief = own.copy()
                np.add.at(belief, target, message)
                leaving = belief[source] - message[back]
                sent = np.logaddexp.reduce(leaving[:, :, None] + self.links[kind], axis=1)
                message = (message + sent - np.logaddexp.reduce(sent, axis=1, keepdims=True)) / 2
            np.add.at(own, target, message)
        return np.exp(own - np.logaddexp.reduce(own, axis=1, keepdims=True))


def train(graph: Graph, rounds: int = 300, rate: float = 0.5, decay: float = 1e-3) -> Field:
    """Fit the words' weights by gradient steps, and the links' from how often labels meet."""
    labels = 1 + len(KINDS)
    field_ = Field(np.zeros((SHAPES, labels)), np.zeros((_FLAGS, labels)), np.zeros((2, labels, labels)))
    if not graph.words:
        return field_
    known, shapes, flags = np.array(graph.known), np.array(graph.shapes), np.array(graph.flags, float)
    truth = np.eye(labels)[known]
    memory = [np.full_like(field_.shapes, 1e-3), np.full_like(field_.flags, 1e-3)]
    for _ in range(rounds):
        scores = field_.shapes[shapes] + flags @ field_.flags
        error = (np.exp(scores - np.logaddexp.reduce(scores, axis=1, keepdims=True)) - truth) / len(known)
        by_shape = np.zeros_like(field_.shapes)
        np.add.at(by_shape, shapes, error)
        for weights, step, seen in zip((field_.shapes, field_.flags), (by_shape, flags.T @ error), memory, strict=True):
            step = step + decay * weights / len(known)
            seen += step**2
            weights -= rate * step / np.sqrt(seen)
    for kind in (0, 1):
        met = np.zeros((labels, labels))
        for a, b, how in graph.links:
            if how == kind:
                met[known[a], known[b]] += 1
                met[known[b], known[a]] += 1
        # Against what the labels' shares among these links would give; labels never seen there stay neutral.
        chance = np.outer(met.sum(1), met.sum(0)) / max(1, met.sum())
        field_.links[kind] = np.log((met + SMOOTHING) / (chance + SMOOTHING))
    return field_


def fit(docs: DataFrame, sample: int = SAMPLE) -> Field:
    """Train on at most sample documents with a digit or '@', chosen by a hash.

    They are learnt from as a whole, one after the other, until they have given SAMPLE_WORDS
    words with a digit or '@'.
    """
    signed = docs.filter(F.col("text").rlike("[0-9@]")).select("doc_id", "text")
    chosen = sampled(signed, F.xxhash64("doc_id", "text"), sample)
    graph = Graph()
    for number, row in enumerate(chosen.toLocalIterator()):
        graph.add(number, row["text"], pattern_spans(row["text"]))
        if len(graph.words) >= SAMPLE_WORDS:
            break
    return train(graph)


def added_spans(texts: list[str], spans: list[list[Span]], model: Field) -> list[list[Span]]:
    """Spans of words that the field is confident of, besides those of the patterns.

    Neighbouring words of one label form one span, without the punctuation around it.
    """
    graph, out = Graph(), [[] for _ in texts]
    for document, (text, found) in enumerate(zip(texts, spans, strict=True)):
        if _SIGN.search(text):
            graph.add(document, text, found)
    if not graph.words:
        return out
    chances = model.probabilities(graph)
    best = chances[:, 1:].argmax(1)
    sure = (chances[np.arange(len(best)), best + 1] >= CONFIDENT) & (np.array(graph.known) == 0)
    near = {b for _, b, distant in graph.links if not distant}
    for node in np.flatnonzero(sure).tolist():
        document, start, end = graph.words[node]
        kind, word = int(best[node]), texts[document][start:end]
        start, end = start + len(word) - len(word.lstrip(_EDGES)), end - len(word) + len(word.rstrip(_EDGES))
        joined = node in near and sure[node - 1] and best[node - 1] == kind and out[document]
        if joined:
            out[document][-1] = (kind, out[document][-1][1], end)
        elif start < end:
            out[document].append((kind, start, end))
    return out


def find_personal_data(docs: DataFrame, model: Field | None = None) -> DataFrame:
    """doc_id and spans of every document; without a model, one is fitted on docs.

    spans lists kind, start, end (code points, end exclusive) and added, which is false for
    matches of the patterns. They come in the order of KINDS, then by start. NULL and empty
    texts have none; repeated rows each get a row; other columns are ignored.
    """
    spark = docs.sparkSession
    python_stages(spark)
    shared = spark.sparkContext.broadcast(model or fit(docs))  # of fixed size
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("added", pa.bool_())]))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_batches(batches):
            known = [pattern_spans(t) for t in texts]
            more = added_spans(texts, known, shared.value)
            rows = [[{"kind": KINDS[k], "start": s, "end": e, "added": new} for k, s, e, new in sorted(
                [(*x, False) for x in a] + [(*x, True) for x in b])] for a, b in zip(known, more, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, kind)], ["doc_id", "spans"])

    only_id = docs.select("doc_id")
    return docs.select("doc_id", "text").mapInArrow(
        found, f"doc_id {only_id.schema['doc_id'].dataType.simpleString()}, "
        "spans array<struct<kind: string, start: int, end: int, added: boolean>>")


def spans_text(spans: str | Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
