"""URL filters: rules by host and path, and a language model for what no rule covers.

Rules name a host and a path prefix; the longest that fits decides. URLs that rules accept
or reject teach two character models, one for each verdict. The models are of variable
order: a character's probability mixes what followed contexts of every length up to ORDER
characters, each weighted by how often it was seen, so an unseen context falls back on
shorter ones. Any other URL is judged by the difference of its log-likelihoods per character
against a threshold calibrated on URLs that the models haven't seen.

A character's share of the score depends only on itself and the ORDER characters before it.
Each such run is counted exactly and scored once, in tables that grow with the variety of
the URLs; the URLs then look their runs up in chunks, each distinct run once a chunk.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinecat.llm.common import python_stages, schema_with, starts_of, stored

#: Characters of context at most.
ORDER = 5
#: URLs that look up their runs together, at most.
CHUNK_ROWS = 2_000
#: Weight of the shorter context's probability, in observations.
PRIOR = 2.0
#: Of this many labelled URLs, one is kept for calibration.
HELD_OUT = 5
#: Steps per unit in the calibration's histograms of scores, and the largest score told apart.
STEPS, LIMIT = 200, 5

_START, _END = b"\x02" * ORDER, b"\x03"
_DIGITS = bytes.maketrans(b"123456789", b"000000000")
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with its subdomains, and paths that start with the given one."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | F.endswith(host, F.lit("." + self.host))) & F.startswith(path, F.lit(self.path))


def split_url(url: str | Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both are empty for NULL or without '://'."""
    parts = [F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit("")) for i in (1, 2)]
    return F.translate(parts[0], _CAPITALS, _CAPITALS.lower()), parts[1]


def _runs(urls: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Every character with the ORDER before it, packed into a long, and the characters of each URL.

    The character itself is the lowest byte. Digits count as one character, so numbers in
    URLs look alike.
    """
    data = [_START + (url or "").encode("utf-8", "replace").translate(_DIGITS) + _END for url in urls]
    lengths = np.fromiter(map(len, data), np.int64, len(data))
    flat = np.frombuffer(b"".join(data), np.uint8).astype(np.int64)
    real = np.ones(len(flat), bool)
    for i in range(ORDER):
        real[starts_of(lengths)[:-1] + i] = False
    at = np.flatnonzero(real)
    return sum((flat[at - i] << 8 * i for i in range(ORDER + 1)), np.zeros(len(at), np.int64)), lengths - ORDER


def _chunked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the chunk that each row belongs to; a chunk is no larger than a batch."""
    for batch in batches:
        for start in range(0, batch.num_rows, CHUNK_ROWS):
            part = batch.slice(start, CHUNK_ROWS)
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array([uuid4().int >> 65] * part.num_rows, pa.int64())], [*part.schema.names, "chunk"])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct runs of each batch's chunks, and how often rejected and accepted URLs have them."""
    for batch in filter(len, batches):
        runs, lengths = _runs(batch.column("url").to_pylist())
        chunks, chunk = np.unique(batch.column("chunk").to_numpy(), return_inverse=True)
        label = np.repeat(batch.column("taught").to_numpy(), lengths)
        chunk = np.repeat(chunk, lengths)
        for i, name in enumerate(chunks):
            here = chunk == i
            found, at = np.unique(runs[here], return_inverse=True)
            counts = [np.bincount(at[label[here] == x], minlength=len(found)).astype(np.int64) for x in (0, 1)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(found), name)), pa.array(found), *map(pa.array, counts)],
                ["chunk", "run", "rejected", "accepted"])


def _shares(counts: DataFrame) -> DataFrame:
    """run and share: what the run's last character adds to a URL's score.

    A run's chances follow from those of the run without its first character, so every
    join and window meets at most 256 runs a key.
    """
    labels = ("rejected", "accepted")
    chances = None
    for order in range(ORDER + 1):
        run = F.col("run").bitwiseAND((1 << 8 * (order + 1)) - 1)
        level = counts.groupBy(run.alias("run")).agg(*[F.sum(x).alias(x) for x in labels])
        context = Window.partitionBy(F.shiftright("run", 8))
        level = level.select(
            "*", *[F.sum(x).over(context).alias(f"{x}_context") for x in labels],
            F.col("run").bitwiseAND((1 << 8 * order) - 1).alias("shorter"))
        if order:
            # Without its first character, a run is its last `order` characters.
            level = level.join(chances.withColumnRenamed("run", "shorter"), "shorter")
        chances = level.select("run", *[
            ((F.col(x) + PRIOR * (F.col(f"{x}_chance") if order else F.lit(1 / 256))) / (F.col(f"{x}_context") + PRIOR))
            .alias(f"{x}_chance") for x in labels])
    return chances.select("run", (F.log("accepted_chance") - F.log("rejected_chance")).alias("share"))


def _scored(key: tuple, rows: pa.Table, shares: pa.Table) -> pa.Table:
    """A chunk's rows with their score, from the shares of all its runs."""
    order = np.argsort(shares["run"].to_numpy())
    known, share = shares["run"].to_numpy()[order], shares["share"].to_numpy()[order]
    runs, lengths = _runs(rows["url"].to_pylist())
    scores = np.add.reduceat(share[np.searchsorted(known, runs)], starts_of(lengths)[:-1]) / lengths
    return rows.drop_columns(["chunk"]).append_column("score", pa.array(scores))


def score_urls(urls: DataFrame) -> DataFrame:
    """Add score to rows with url and taught: 1 for accepted URLs to learn from, 0 for rejected, else -1.

    The score is a URL's log-likelihood as an accepted one, less that as a rejected one, a
    character. Repeated URLs count each time.
    """
    python_stages(urls.sparkSession)
    rows = stored(urls.mapInArrow(_chunked, schema_with(urls, chunk="long")), "url-chunks")
    runs = stored(rows.select("url", "taught", "chunk").mapInArrow(
        _counted, "chunk long, run long, rejected long, accepted long"), "url-runs")
    counts = stored(runs.groupBy("run").agg(F.sum("rejected").alias("rejected"), F.sum("accepted").alias("accepted")), "url-counts")
    shares = runs.select("chunk", "run").join(stored(_shares(counts), "url-shares"), "run")
    return rows.groupBy("chunk").cogroup(shares.groupBy("chunk")).applyInArrow(_scored, schema_with(urls, score="double"))


def threshold(scored: DataFrame) -> float:
    """The score that best tells accepted URLs (label 1) from rejected ones (label 0).

    It has the best mean of both labels' accuracies, or is 0 if one label has no URLs.
    """
    step = F.least(F.greatest(F.round(F.col("score") * STEPS), F.lit(-LIMIT * STEPS)), F.lit(LIMIT * STEPS)).cast("int")
    found = np.zeros((2, 2 * LIMIT * STEPS + 1))
    for row in scored.groupBy("label", step.alias("step")).count().collect():
        found[row["label"], row["step"] + LIMIT * STEPS] = row["count"]
    if not found.any(1).all():
        return 0.0
    share = found / found.sum(1, keepdims=True)
    right = share[0].cumsum() - share[0] + share[1][::-1].cumsum()[::-1]
    best = np.flatnonzero(right >= right.max() - 1e-9)  # the middle of the best range
    return float((best.mean() - LIMIT * STEPS - 0.5) / STEPS)


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row per page: page_id, host, path, rule (its text, or NULL), score and verdict.

    The verdict is that of the longest rule that fits, else allow if the URL scores at least
    the threshold and block if not. The models learn from all pages that rules decide. NULL
    URLs are judged as empty ones; repeated rows each get a row; other columns are ignored.
    rules should be few, as each page is held against all of them.
    """
    host, path = split_url("url")
    split = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    chosen = F.lit(None).cast("int")
    order = sorted(range(len(rules)), key=lambda i: len(rules[i].text))
    for i in order:  # the longest comes last and so is asked first
        chosen = F.when(rules[i].fits(F.col("host"), F.col("path")), F.lit(i)).otherwise(chosen)
    texts = F.array(*[F.lit(r.text) for r in rules]).cast("array<string>")
    verdicts = F.array(*[F.lit(r.verdict) for r in rules]).cast("array<string>")
    ruled = split.withColumn("_rule", chosen).select(
        "*", F.get(texts, "_rule").alias("rule"), F.get(verdicts, "_rule").alias("ruled")).drop("_rule")
    label = (F.col("ruled") == "allow").cast("int")
    held = F.pmod(F.xxhash64("url"), F.lit(HELD_OUT)) == 0
    scored = stored(score_urls(ruled.withColumn("taught", F.when(held, -1).otherwise(F.coalesce(label, F.lit(-1))))), "url-scores")
    least = threshold(scored.filter(held & F.col("ruled").isNotNull()).select(label.alias("label"), "score"))
    learnt = F.when(F.col("score") >= least, "allow").otherwise("block")
    return scored.select("page_id", "host", "path", "rule", "score", F.coalesce("ruled", learnt).alias("verdict"))
