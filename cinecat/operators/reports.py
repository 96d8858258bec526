"""One-row reports and the genre statistics file.

Report rows hold collections by design (the vocabulary, per-genre counts, the top
combinations); each collection is built from an already aggregated result whose size is
the vocabulary or k, never from raw records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinecat.functions.order import ranked
from cinecat.functions.text import default_title, is_admitted_title
from cinecat.operators.genres import (
    genre_occurrence_counts,
    genre_record_counts,
    top_combinations,
    top_genres,
)
from cinecat.operators.records import clean_columns, distinct_records
from cinecat.schema import RECORD_FIELDS


def genre_report(records: DataFrame, top_k: int = 20) -> DataFrame:
    """One row: record count, sorted vocabulary, occurrences per genre and the top combinations.

    Count, vocabulary and occurrences come from one set of distinct records, so Spark
    deduplicates once and reuses that shuffle for each part.
    """
    recs = distinct_records(records, "genres")
    counts = genre_occurrence_counts(recs, distinct=True)
    found = counts.select(F.sort_array(F.collect_list("genre"))).scalar()
    stats = counts.select(F.map_from_entries(F.collect_list(F.struct("genre", "n")))).scalar()
    combos = top_combinations(records, top_k).select(F.map_from_entries(F.collect_list(F.struct("combo", "n")))).scalar()
    return recs.agg(F.count(F.lit(1)).alias("movies_count")).select(
        "movies_count",
        found.alias("genres_found"),
        stats.alias("genre_stats"),
        combos.alias("genre_combinations"),
    )


def catalog_summary(records: DataFrame, top_k: int = 15) -> DataFrame:
    """End-of-crawl summary: records, records per source, vocabulary size, top genres. No row when empty.

    Every part reads the same distinct (snapshot, seq, source, genres) records, so the
    records are deduplicated once.
    """
    recs = distinct_records(records, "source", "genres")
    per_source = (
        recs.groupBy(F.coalesce("source", F.lit("unknown")).alias("source"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.map_from_entries(F.collect_list(F.struct("source", "n"))))
        .scalar()
    )
    vocab = genre_occurrence_counts(recs, distinct=True).select(F.count(F.lit(1))).scalar()
    top = top_genres(recs, top_k, distinct=True).select(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rank", "genre", "n", "pct"))),
            lambda x: F.struct(x["genre"].alias("genre"), x["n"].alias("n"), x["pct"].alias("pct")),
        )
    ).scalar()
    return (
        recs.agg(F.count(F.lit(1)).alias("movies_count"))
        .filter(F.col("movies_count") > 0)
        .select(
            "movies_count",
            per_source.alias("source_counts"),
            vocab.alias("genres_found"),
            top.alias("top_genres"),
        )
    )


def genre_stats(records: DataFrame) -> DataFrame:
    """Records per genre with the 1-based position in the statistics file (n desc, genre asc)."""
    return ranked(genre_record_counts(records), [F.desc("n"), F.asc("genre")], "pos").select("genre", "n", "pos")


def genre_stats_json(stats: DataFrame) -> DataFrame:
    """The statistics as one JSON object {genre: n} in position order; no row when empty."""
    entries = F.array_sort(F.collect_list(F.struct("pos", "genre", "n")))
    as_map = F.map_from_entries(F.transform(entries, lambda x: F.struct(x["genre"], x["n"])))
    return stats.agg(F.count(F.lit(1)).alias("_n"), F.to_json(as_map).alias("value")).filter("_n > 0").select("value")


def snapshot_records(records: DataFrame) -> DataFrame:
    """Cleaned, admitted records in (snapshot, seq) order, as a snapshot stores them."""
    recs = clean_columns(distinct_records(records, *RECORD_FIELDS))
    titled = recs.withColumn("title", default_title("title"))
    return titled.filter(is_admitted_title("title"))
