"""Jobs over the fetch log (fetched_pages), the feed configuration (list_feeds) and the
saved crawl state (seen_urls) under a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinecat.operators import catalog, extract, fetch, insights, links, listings
from cinecat.schema import SEEN_URLS_SCHEMA
from cinecat.session import run_dir
from cinecat.sources import versioned
from cinecat.sources.tables import read_table


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fetched_pages")


def _feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "list_feeds")


def _seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "seen_urls")


def latest_page_per_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fetch.latest_page_per_url(_pages(spark, tables_dir))


def fetch_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fetch.fetch_status_summary(_pages(spark, tables_dir))


def retry_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fetch.retry_queue(_pages(spark, tables_dir))


def extract_maoyan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.extract_site(_pages(spark, tables_dir), "maoyan")


def extract_mtime(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.extract_site(_pages(spark, tables_dir), "mtime")


def extract_dytt(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.extract_site(_pages(spark, tables_dir), "dytt")


def extract_1905(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.extract_site(_pages(spark, tables_dir), "1905")


def union_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All four sites' records in one pass over the detail pages."""
    return extract.extract_records(_pages(spark, tables_dir))


def extraction_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.extraction_errors(_pages(spark, tables_dir))


def seed_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return links.seed_pages(_feeds(spark, tables_dir))


def route_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return links.route_pages(_pages(spark, tables_dir), _feeds(spark, tables_dir))


def extract_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return links.extract_links(_pages(spark, tables_dir), _feeds(spark, tables_dir)).select(
        "page_id", "pos", "source", "href", "url"
    )


def new_links(spark: SparkSession, tables_dir: str, frontier_dir: str | None = None) -> DataFrame:
    """Deduplicate discovered links and write them as the crawl frontier."""
    out = frontier_dir or run_dir(spark, "frontier")
    links.new_links(_pages(spark, tables_dir), _feeds(spark, tables_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def unfetched_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return links.unfetched_links(_pages(spark, tables_dir), _feeds(spark, tables_dir))


def update_seen_urls(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Merge new links into the saved crawl state and replace it atomically.

    The state lives as a versioned table; the first run starts from the seen_urls table.
    Running again on the same input changes nothing, since existing entries are kept.
    """
    root = state_dir or run_dir(spark, "crawl_state")
    current = versioned.current_path(spark, root)
    seen = spark.read.schema(SEEN_URLS_SCHEMA).parquet(current) if current else _seen(spark, tables_dir)
    merged = links.update_seen_urls(_pages(spark, tables_dir), _feeds(spark, tables_dir), seen)
    return spark.read.parquet(versioned.commit(merged, root))


def resume_crawl_after_stop(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Links still to queue after a stop: written as the frontier and added to the crawl state.

    The state is a versioned table under out_dir; the first run starts from the seen_urls
    table, and a later one skips what earlier ones queued.
    """
    out = out_dir or run_dir(spark, "resume")
    pages, feeds, seen = _pages(spark, tables_dir), _feeds(spark, tables_dir), _seen(spark, tables_dir)
    if current := versioned.current_path(spark, f"{out}/crawl_state"):
        seen = spark.read.schema(SEEN_URLS_SCHEMA).parquet(current)
    firsts = links.first_occurrences(links.delivered_links(pages, feeds))
    firsts.write.mode("overwrite").parquet(f"{out}/discovered")
    discovered = spark.read.parquet(f"{out}/discovered")
    fresh = discovered.join(seen.select("url"), "url", "left_anti")
    fresh.select("url", "source", "first_page_id", "first_pos").write.mode("overwrite").parquet(f"{out}/frontier")
    versioned.commit(links.merge_seen_urls(seen, fresh), f"{out}/crawl_state")
    return spark.read.parquet(f"{out}/frontier")


def crawl_lag_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.crawl_lag_by_source(read_table(spark, tables_dir, "extraction_log"), _pages(spark, tables_dir))


def film_list_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listings.film_list_history(_pages(spark, tables_dir), _feeds(spark, tables_dir))


def fetch_referrers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listings.fetch_referrers(_pages(spark, tables_dir), _feeds(spark, tables_dir))


def repair_seen_urls(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Replace the saved crawl state with the repaired one, as a new table version."""
    root = state_dir or run_dir(spark, "repaired_state")
    return spark.read.parquet(versioned.commit(links.repair_seen_urls(_seen(spark, tables_dir), _feeds(spark, tables_dir)), root))


def crawl_funnel(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count each site's discovered links by outcome; links that are not stored are written too."""
    out = out_dir or run_dir(spark, "crawl_funnel")
    pages, feeds = _pages(spark, tables_dir), _feeds(spark, tables_dir)
    stored = catalog.admitted_versions(read_table(spark, tables_dir, "movie_records"))
    links.link_outcomes(links.new_links(pages, feeds), pages, extract.extract_records(pages), stored).write.parquet(
        f"{out}/links")
    found = spark.read.schema("url string, source string, outcome string").parquet(f"{out}/links")
    found.filter("outcome != 'stored'").write.parquet(f"{out}/lost")
    return found.groupBy("source", "outcome").agg(F.count("*").alias("urls"))
