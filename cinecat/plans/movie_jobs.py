"""Jobs over the stored movie records (the movie_records table under a tables folder).

Each job takes (spark, tables_dir) plus its own parameters and returns a DataFrame. Jobs
whose purpose includes writing (quarantine, catalog merge, statistics file, snapshot)
write under the session's work folder and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cinecat.operators import approx, catalog, drift, films, genre_sets, genres, insights, people, ratings, records, reports, similar
from cinecat.operators.graph import genre_components as components
from cinecat.schema import MOVIE_RECORDS_SCHEMA, RECORD_FIELDS
from cinecat.session import run_dir
from cinecat.sources import buckets as bucketed
from cinecat.sources import versioned
from cinecat.sources.tables import read_table
from cinecat.sources.writers import write_json_lines, write_text


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "movie_records")


def clean_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.clean_movies(_records(spark, tables_dir))


def default_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.default_title(_records(spark, tables_dir))


def admit_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.admit_movies(_records(spark, tables_dir))


def rejected_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split records into admitted and quarantined rows side by side; return the quarantine.

    One pass deduplicates and cleans the records and writes them partitioned by outcome
    (outcome=admitted / outcome=quarantine), so neither table is computed twice.
    """
    out = out_dir or run_dir(spark, "admission")
    recs = records.distinct_records(_records(spark, tables_dir), *RECORD_FIELDS)
    raw = recs.select(
        "*",
        F.col("url").alias("raw_url"),
        F.col("title").alias("raw_title"),
        records.rejection_reason("title").alias("reason"),
    )
    cleaned = records.clean_columns(raw, skip=("snapshot", "raw_url", "raw_title", "reason"))
    outcome = F.when(F.col("reason").isNull(), "admitted").otherwise("quarantine").alias("outcome")
    split = cleaned.select("*", outcome)
    split.write.mode("overwrite").partitionBy("outcome").parquet(out)
    return spark.read.schema(split.schema).parquet(out).filter("outcome = 'quarantine'").select(
        "snapshot", "seq", F.col("raw_url").alias("url"), "raw_title", "reason"
    )


def cap_movies(spark: SparkSession, tables_dir: str, n: int = 2000) -> DataFrame:
    return records.cap_movies(_records(spark, tables_dir), n)


def movie_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.movie_count(_records(spark, tables_dir))


def source_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.source_distribution(_records(spark, tables_dir))


def upsert_movie_catalog(spark: SparkSession, tables_dir: str, catalog_dir: str | None = None) -> DataFrame:
    """Merge the records into the URL-keyed catalog table and return the catalog.

    The catalog and its ledger of merged versions are replaced atomically as a new table
    version; running again on the same records leaves the catalog unchanged.
    """
    root = catalog_dir or run_dir(spark, "catalog")
    admitted = catalog.admitted_versions(_records(spark, tables_dir)).persist()
    try:
        return merge_into_catalog(spark, admitted, root)
    finally:
        admitted.unpersist()


def merge_into_catalog(spark: SparkSession, admitted: DataFrame, root: str) -> DataFrame:
    """Merge admitted versions into the catalog at root; catalog and ledger commit together.

    The first merge into an empty catalog needs no joins: the catalog is the latest version
    per URL and the ledger is the set of version keys.
    """
    if versioned.current_version(spark, root) is None:
        first = catalog.latest_versions(admitted).select(*catalog.CATALOG_COLUMNS)
        keys = admitted.select("url", "snapshot", "seq").distinct()
        version = versioned.commit_tables({"catalog": first, "ledger": keys}, root)
        return spark.read.parquet(f"{version}/catalog")
    current = versioned.read_current(spark, root, catalog_schema(), "catalog")
    ledger = versioned.read_current(spark, root, ledger_schema(), "ledger")
    merged, new_ledger = catalog.merge_catalog(current, ledger, admitted)
    version = versioned.commit_tables({"catalog": merged, "ledger": new_ledger}, root)
    return spark.read.parquet(f"{version}/catalog")


def merge_into_buckets(spark: SparkSession, admitted: DataFrame, root: str, buckets: int = 32) -> None:
    """Merge admitted versions into a catalog stored in buckets by URL.

    Only the buckets of the batch's URLs are read and written, so a small batch costs the same
    however large the catalog is. buckets counts for a new catalog; an existing one keeps its own.
    """
    admitted = admitted.persist()
    try:
        buckets = bucketed.bucket_count(spark, root, buckets)
        touched = {r[0] for r in admitted.select(bucketed.bucket_of("url", buckets)).distinct().collect()}
        if touched:
            stored = bucketed.read_buckets(spark, root, "catalog", catalog_schema(), touched)
            ledger = bucketed.read_buckets(spark, root, "ledger", ledger_schema(), touched)
            merged, ledger = catalog.merge_catalog(stored, ledger, admitted)
            bucketed.replace_buckets({"catalog": merged, "ledger": ledger}, root, "url", buckets)
    finally:
        admitted.unpersist()


def catalog_schema():
    from pyspark.sql import types as T

    return T.StructType(
        [
            T.StructField("url", T.StringType()),
            T.StructField("title", T.StringType()),
            T.StructField("genres", T.ArrayType(T.StringType())),
            T.StructField("rating", T.StringType()),
            T.StructField("source", T.StringType()),
            T.StructField("crawl_time", T.StringType()),
            T.StructField("snapshot", T.StringType()),
            T.StructField("seq", T.LongType()),
            T.StructField("versions", T.LongType()),
        ]
    )


def ledger_schema():
    from pyspark.sql import types as T

    return T.StructType(
        [T.StructField("url", T.StringType()), T.StructField("snapshot", T.StringType()), T.StructField("seq", T.LongType())]
    )


def snapshot_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.snapshot_profile(_records(spark, tables_dir))


def field_coverage_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.field_coverage_by_source(_records(spark, tables_dir))


def snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.snapshot_diff(_records(spark, tables_dir))


def genre_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genres.genre_distribution(_records(spark, tables_dir))


def genre_movie_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genres.genre_movie_counts(_records(spark, tables_dir))


def genre_vocabulary(spark: SparkSession, tables_dir: str, admitted_only: bool = False) -> DataFrame:
    return genres.genre_vocabulary(_records(spark, tables_dir), admitted_only)


def genre_combinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genres.genre_combinations(_records(spark, tables_dir))


def genre_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genres.genre_cooccurrence(_records(spark, tables_dir))


def genre_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genres.genre_matrix(_records(spark, tables_dir))


def genre_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genres.genre_coverage(_records(spark, tables_dir))


def genre_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return components(_records(spark, tables_dir))


def top_genres(spark: SparkSession, tables_dir: str, k: int = 15) -> DataFrame:
    return genres.top_genres(_records(spark, tables_dir), k)


def top_combinations(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return genres.top_combinations(_records(spark, tables_dir), k)


def genre_share_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genres.genre_share_by_source(_records(spark, tables_dir))


def genre_trend_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genres.genre_trend_by_year(_records(spark, tables_dir))


def rated_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.rated_movies(_records(spark, tables_dir))


def rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.rating_stats(_records(spark, tables_dir))


def rating_stats_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.rating_stats_by_source(_records(spark, tables_dir))


def rating_stats_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.rating_stats_by_genre(_records(spark, tables_dir))


def filter_by_genre(spark: SparkSession, tables_dir: str, genre: str = "科幻") -> DataFrame:
    return ratings.filter_by_genre(_records(spark, tables_dir), genre)


def top_movies_by_genre(spark: SparkSession, tables_dir: str, genre: str = "科幻", k: int = 5) -> DataFrame:
    return ratings.top_movies_by_genre(_records(spark, tables_dir), genre, k)


def top_movies_per_genre(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return ratings.top_movies_per_genre(_records(spark, tables_dir), k)


def preview_movies(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return ratings.preview_movies(_records(spark, tables_dir), k)


def approx_distinct_urls_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_urls_by_source(_records(spark, tables_dir))


def approx_top_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_top_genres(_records(spark, tables_dir))


def approx_rating_quantiles_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_rating_quantiles_by_genre(_records(spark, tables_dir))


def genre_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the one-row genre report and write it as one JSON document."""
    out = out_dir or run_dir(spark, "genre_report")
    report = reports.genre_report(_records(spark, tables_dir))
    write_json_lines(report.coalesce(1), f"{out}/genre_report")
    return spark.read.schema(report.schema).json(f"{out}/genre_report")


def catalog_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.catalog_summary(_records(spark, tables_dir))


def write_genre_stats(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the genre statistics file, one JSON object in position order; return its rows."""
    out = out_dir or run_dir(spark, "genre_stats")
    stats = reports.genre_stats(_records(spark, tables_dir))
    stats.write.mode("overwrite").parquet(f"{out}/rows")
    written = spark.read.parquet(f"{out}/rows")
    if written.limit(1).count() > 0:
        write_text(reports.genre_stats_json(written).coalesce(1), f"{out}/genre_statistics.json")
    return written


def write_snapshot(spark: SparkSession, tables_dir: str, ts: dt.datetime | None = None,
                   out_dir: str | None = None) -> DataFrame:
    """Write all cleaned, admitted records as one snapshot named by count and time.

    The records are written once into a staging folder while an observed metric counts
    them; the folder is then renamed to movies_<count>_items_<time>.json. Nothing is left
    when no record is admitted.
    """
    stamp = (ts or dt.datetime(2026, 12, 31, 23, 59, 59)).strftime("%Y%m%d_%H%M%S")
    out = out_dir or run_dir(spark, "snapshots")
    admitted = reports.snapshot_records(_records(spark, tables_dir))
    seen = Observation("snapshot")
    # The metric sits above the sort, so the sort's sampling pass does not count rows.
    ordered = admitted.orderBy("snapshot", "seq").drop("snapshot", "seq")
    staged = ordered.observe(seen, F.count(F.lit(1)).alias("records"))
    staging = f"{out}/_staging_{stamp}"
    write_json_lines(staged, staging)
    n = seen.get["records"]
    if n == 0:
        versioned.remove_own(spark, staging)
        return spark.createDataFrame([], "name string, records bigint")
    name = f"movies_{n}_items_{stamp}.json"
    versioned.rename(spark, staging, f"{out}/{name}")
    written = spark.read.schema(MOVIE_RECORDS_SCHEMA).json(f"{out}/{name}")
    return written.agg(F.count(F.lit(1)).alias("records")).select(F.lit(name).alias("name"), "records")


def duplicate_films_across_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.duplicate_films_across_sites(_records(spark, tables_dir))


def snapshot_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.snapshot_growth(_records(spark, tables_dir))


def genre_alias_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.genre_alias_candidates(_records(spark, tables_dir))


def rating_histogram_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.rating_histogram_by_source(_records(spark, tables_dir))


def normalize_genres(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the table of genre spellings and apply it to every record's genres."""
    out = out_dir or run_dir(spark, "genre_spellings")
    recs = _records(spark, tables_dir)
    insights.genre_spellings(recs).write.mode("overwrite").parquet(out)
    return insights.normalize_genres(recs, spark.read.parquet(out))


def unify_film_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return films.unify_film_catalog(_records(spark, tables_dir))


def film_page_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return films.film_page_history(_records(spark, tables_dir))


def extraction_drift(spark: SparkSession, tables_dir: str, min_score: float = 25.0) -> DataFrame:
    return drift.extraction_drift(_records(spark, tables_dir), min_score)


def person_filmographies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return films.person_filmographies(films.unify_film_catalog(_records(spark, tables_dir)))


def frequent_genre_sets(spark: SparkSession, tables_dir: str, one_in: int = 200) -> DataFrame:
    return genre_sets.frequent_genre_sets(normalize_genres(spark, tables_dir), one_in)


def central_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    return people.central_people(films.unify_film_catalog(_records(spark, tables_dir)))


def similar_films(spark: SparkSession, tables_dir: str, places: int = 10) -> DataFrame:
    return similar.similar_films(films.unify_film_catalog(_records(spark, tables_dir)), places)
