"""Text jobs over the corpus tables: each takes (spark, tables folder) and returns a DataFrame.

Vocabulary files come from the folder given as tokenizers, or else from the one that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinecat.llm import (
    byte_bpe, lines, manifest, mixing, neighbours, personal_data, phrases, piece_bpe, quality, simhash, token_files, toxicity,
    urls)
from cinecat.llm.common import table

WORD_VOCABULARY, BYTE_RANKS, PIECE_MODEL = "word_bpe_49k.json", "byte_bpe_multi_50k.tiktoken", "piece_bpe_32k.model"

#: What is known about sites: the longest rule that fits a page decides.
URL_RULES = [
    urls.Rule("allow", "com", "/"),
    urls.Rule("block", "example.com", "/en/"),
    urls.Rule("allow", "www.example.com", "/en/"),
    urls.Rule("block", "net", "/es/"),
    urls.Rule("block", "net", "/fr/"),
]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_id_files(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Write the corpus as token-id files and list what they hold for each document.

    n_tokens counts the closing id too, and ids_crc32 is the checksum of a document's ids.
    """
    path = token_files.write_token_files(table(spark, tables, "documents"), tokenizer_file(WORD_VOCABULARY, tokenizers))
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Rule statistics of every document, and whether it is kept."""
    labels = table(spark, tables, "labels").select("doc_id", F.col("quality").alias("label"))
    judged = quality.judge_quality(table(spark, tables, "documents"), labels)
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, *(c for c in judged.columns if c not in first))


def nearest_vectors(spark: SparkSession, tables: str, k: int = 20, every: int = 20) -> DataFrame:
    """The k nearest vectors of each vector whose id is divisible by every."""
    return neighbours.nearest(table(spark, tables, "embeddings"), F.col("vec_id") % every == 0, k)


def toxicity_scores(spark: SparkSession, tables: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document; a quarter of the ids is held out from training."""
    docs = table(spark, tables, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    labels = table(spark, tables, "labels").filter(~held_out).select("doc_id", F.col("toxic").alias("label"))
    return toxicity.score_toxicity(docs, toxicity.fit(docs, labels)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def byte_tokens(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded bytes."""
    ranks = byte_bpe.read_ranks(spark, tokenizer_file(BYTE_RANKS, tokenizers))
    return byte_bpe.round_trip(table(spark, tables, "documents"), ranks).drop("tokens")


def line_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Every longer line of the corpus, and whether it is kept or repeats an earlier one."""
    return lines.repeated_lines(table(spark, tables, "documents"))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words the mix of sources takes from each document."""
    return mixing.mix_sources(table(spark, tables, "documents"), mixing.word_count("text")).drop("source")


def simhash_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, tables, "documents"))


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by the language models."""
    return urls.judge_urls(table(spark, tables, "pages"), URL_RULES)


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    found = personal_data.find_personal_data(table(spark, tables, "documents"))
    base = F.filter("spans", lambda s: ~s["added"])

    def count(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, personal_data.KINDS), F.sha2(personal_data.spans_text(base), 256).alias("base_sha256"),
        personal_data.spans_text("spans").alias("spans"))


def language_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """The 2,000 phrases of two or three words that stick together best, per language."""
    return phrases.collocations(table(spark, tables, "documents"))


def piece_tokens(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Encode and decode every document by word pieces; digests of the ids and of the text."""
    model = piece_bpe.read_model(spark, tokenizer_file(PIECE_MODEL, tokenizers))
    return piece_bpe.round_trip(table(spark, tables, "documents"), model).drop("tokens")


def dataset_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """Prove that every document belongs to the corpus, with a drill on altered documents.

    One document in seven is checked with a wrong length, which its proof must expose:
    verified is false exactly there, except where no length is known.
    """
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    altered = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    seen = F.when(altered, manifest.leaf(*(F.col(f) + 1 if f == "n_chars" else f for f in fields)))
    proved = manifest.merkle_manifest(
        table(spark, tables, "documents"), manifest.leaf(*fields), "lang", "doc_id", [seen.alias("seen")])
    beside = F.array_join(F.transform("proof", lambda step: F.concat(step["before"], step["after"])), "")
    return proved.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(beside, 256).alias("proof_sha256"),
        manifest.fold(F.coalesce("seen", "leaf"), "proof").alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
