"""Streaming jobs. Each reads its table as a stream, runs until the available input is
processed (availableNow), and returns its sink read back as a batch table.

Checkpoints and sinks live under work (default: a fresh folder in the session's work
folder). Calling a job again with the same work folder resumes from its checkpoint: new
input is processed, committed input is not reprocessed, and emitted rows are not emitted
again.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinecat.operators import extract, fetch, links
from cinecat.operators.catalog import admitted_versions
from cinecat.plans.movie_jobs import catalog_schema, merge_into_buckets
from cinecat.schema import EXTRACTED_SCHEMA, FETCHED_PAGES_SCHEMA
from cinecat.session import run_dir
from cinecat.sources import buckets, snapshots, versioned
from cinecat.sources.tables import read_table, stream_table
from cinecat.streaming import frontier
from cinecat.streaming import pipelines as P
from cinecat.streaming.run import append_to, complete_to, each_batch, rocksdb_state

log = logging.getLogger(__name__)


def _work(spark: SparkSession, job: str, work: str | None) -> str:
    return work or run_dir(spark, job)


def stream_dedup_pages(spark: SparkSession, tables_dir: str, work: str | None = None,
                       pages: DataFrame | None = None) -> DataFrame:
    """Land each fetch once in the page table, dropping replayed deliveries."""
    w = _work(spark, "stream_dedup_pages", work)
    src = pages if pages is not None else stream_table(spark, tables_dir, "fetched_pages")
    append_to(P.unique_pages(src), f"{w}/pages", f"{w}/checkpoint")
    return spark.read.schema(FETCHED_PAGES_SCHEMA).parquet(f"{w}/pages")


def stream_fetch_counts_hourly(spark: SparkSession, tables_dir: str, work: str | None = None,
                               pages: DataFrame | None = None) -> DataFrame:
    """Hourly fetch counts per host and status class, recommitted after every micro-batch."""
    w = _work(spark, "stream_fetch_counts_hourly", work)
    src = pages if pages is not None else stream_table(spark, tables_dir, "fetched_pages")
    complete_to(P.hourly_fetch_stream(src), f"{w}/counts", f"{w}/checkpoint")
    return versioned.read_current(spark, f"{w}/counts", "hour timestamp, host string, status_class string, pages bigint")


def stream_genre_counts(spark: SparkSession, tables_dir: str, work: str | None = None,
                        records: DataFrame | None = None) -> DataFrame:
    """Genre record counts kept current as snapshot records arrive."""
    w = _work(spark, "stream_genre_counts", work)
    src = records if records is not None else stream_table(spark, tables_dir, "movie_records")
    complete_to(P.genre_count_stream(src), f"{w}/counts", f"{w}/checkpoint")
    return versioned.read_current(spark, f"{w}/counts", "genre string, n bigint")


def stream_new_links(spark: SparkSession, tables_dir: str, work: str | None = None,
                     pages: DataFrame | None = None) -> DataFrame:
    """Emit each newly discovered detail link once into the frontier table."""
    w = _work(spark, "stream_new_links", work)
    src = pages if pages is not None else stream_table(spark, tables_dir, "fetched_pages")
    feeds = read_table(spark, tables_dir, "list_feeds")
    append_to(P.new_link_stream(src, feeds), f"{w}/frontier", f"{w}/checkpoint")
    return spark.read.schema("url string, source string").parquet(f"{w}/frontier")


def stream_movies(spark: SparkSession, tables_dir: str, cap: int | None = None, work: str | None = None,
                  pages: DataFrame | None = None) -> DataFrame:
    """Append extracted, cleaned and admitted records to the movie table, up to cap."""
    w = _work(spark, "stream_movies", work)
    src = pages if pages is not None else stream_table(spark, tables_dir, "fetched_pages")
    append_to(P.movie_stream(src, cap), f"{w}/movies", f"{w}/checkpoint")
    return spark.read.schema(EXTRACTED_SCHEMA).parquet(f"{w}/movies")


def stream_progress(spark: SparkSession, tables_dir: str, target: int = 2000, work: str | None = None,
                    pages: DataFrame | None = None) -> DataFrame:
    """Running admitted-record count against the target, reported after every micro-batch."""
    w = _work(spark, "stream_progress", work)
    src = pages if pages is not None else stream_table(spark, tables_dir, "fetched_pages")

    def report(batch: DataFrame, batch_id: int) -> None:
        for row in batch.collect():
            log.info("micro-batch %d: %d of %d records admitted", batch_id, row["admitted"], row["target"])

    complete_to(P.progress_stream(src, target), f"{w}/progress", f"{w}/checkpoint", report=report)
    return versioned.read_current(spark, f"{w}/progress", "admitted bigint, target bigint, reached boolean")


def stream_catalog_upsert(spark: SparkSession, tables_dir: str, work: str | None = None,
                          records: DataFrame | None = None) -> DataFrame:
    """Merge every micro-batch of snapshot records into the URL-keyed catalog.

    A micro-batch rewrites only the buckets of its own URLs, and one that is run again after a
    failure changes nothing."""
    w = _work(spark, "stream_catalog_upsert", work)
    src = records if records is not None else stream_table(spark, tables_dir, "movie_records")

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_into_buckets(batch.sparkSession, admitted_versions(batch), f"{w}/catalog")

    each_batch(src, merge, f"{w}/checkpoint")
    return buckets.read_buckets(spark, f"{w}/catalog", "catalog", catalog_schema())


INGESTED_FIELDS = ("title", "genres", "rating", "source", "url", "crawl_time")


def stream_snapshot_ingest(spark: SparkSession, tables_dir: str, work: str | None = None,
                           files: DataFrame | None = None) -> DataFrame:
    """Parse snapshot files as they land; quarantine unreadable ones; each path once.

    Each micro-batch writes its records and quarantined paths under its batch id with
    overwrite, so a batch replayed after a failure replaces its own output exactly.
    """
    w = _work(spark, "stream_snapshot_ingest", work)
    src = files if files is not None else stream_table(spark, tables_dir, "snapshot_files")

    def ingest(batch: DataFrame, batch_id: int) -> None:
        status = batch.select("path", "body", snapshots.readable("body").alias("ok"))
        status = status.persist()
        good = status.filter("ok").drop("ok")
        snapshots.parse_records(good, strict=False, fields=INGESTED_FIELDS, keep=("path",)).write.mode(
            "overwrite"
        ).parquet(f"{w}/records/batch={batch_id}")
        status.filter(~F.col("ok")).select("path").write.mode("overwrite").parquet(f"{w}/quarantine/batch={batch_id}")
        status.unpersist()

    each_batch(P.snapshot_file_stream(src), ingest, f"{w}/checkpoint")
    schema = "path string, seq bigint, title string, genres array<string>, rating string, source string, url string, crawl_time string, batch int"
    return spark.read.schema(schema).parquet(f"{w}/records").drop("batch")


def stream_crawl_from_pages(spark: SparkSession, tables_dir: str, cap: int | None = None,
                            work: str | None = None, pages: DataFrame | None = None) -> DataFrame:
    """The whole crawl as streams over arriving pages: links into the frontier, admitted
    records into the movie table (up to cap), and the fetches of film pages.

    Returns one row per site with its crawled films so far and the links discovered for it. A
    film counts once, as its latest fetch, and only if a link leads to it, whichever of the
    two arrived first; so the result equals the crawl of all stored pages at once."""
    w = _work(spark, "stream_crawl_from_pages", work)
    src = pages if pages is not None else stream_table(spark, tables_dir, "fetched_pages")
    feeds = read_table(spark, tables_dir, "list_feeds")
    append_to(P.new_link_stream(src, feeds), f"{w}/frontier", f"{w}/checkpoints/frontier")
    append_to(P.movie_stream(src, cap), f"{w}/movies", f"{w}/checkpoints/movies")
    detail = src.filter(links.successful(src) & extract.site_of("url").isNotNull()).select("page_id", "url", "fetched_at")
    append_to(detail, f"{w}/fetches", f"{w}/checkpoints/fetches")
    movies = spark.read.schema(EXTRACTED_SCHEMA).parquet(f"{w}/movies")
    fetches = spark.read.schema("page_id bigint, url string, fetched_at timestamp").parquet(f"{w}/fetches")
    found_links = spark.read.schema("url string, source string").parquet(f"{w}/frontier")
    latest = fetch.latest_fetches(fetches).join(found_links.select("url"), "url", "left_semi").select("page_id")
    admitted = movies.join(latest, "page_id", "left_semi").groupBy("source").agg(F.count(F.lit(1)).alias("records"))
    found = found_links.groupBy("source").agg(F.count(F.lit(1)).alias("links"))
    return admitted.join(found, "source", "full_outer").select(
        "source", F.coalesce("records", F.lit(0)).alias("records"), F.coalesce("links", F.lit(0)).alias("links")
    )


def stream_crawl_frontier(spark: SparkSession, tables_dir: str, work: str | None = None,
                          pages: DataFrame | None = None) -> DataFrame:
    """Keep the work list of a resumed crawl: which links to fetch, to retry, or to leave alone.

    The stream starts from the repaired saved state and emits each link that it lacks once."""
    w = _work(spark, "stream_crawl_frontier", work)
    src = pages if pages is not None else stream_table(spark, tables_dir, "fetched_pages")
    feeds = read_table(spark, tables_dir, "list_feeds")
    saved = versioned.current_path(spark, f"{w}/saved") or versioned.commit(
        links.repair_seen_urls(read_table(spark, tables_dir, "seen_urls"), feeds), f"{w}/saved")
    state = spark.read.parquet(saved)
    with rocksdb_state(spark):
        append_to(frontier.discovered_links(src, feeds, state), f"{w}/discovered", f"{w}/checkpoints/discovered")
    append_to(frontier.fetch_results(src), f"{w}/fetches", f"{w}/checkpoints/fetches")
    return frontier.work_list(
        state, spark.read.schema(frontier.DISCOVERED).parquet(f"{w}/discovered"),
        spark.read.schema("page_id long, url string, ok boolean, retryable boolean").parquet(f"{w}/fetches"))
