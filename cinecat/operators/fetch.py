"""Operators over the fetch log: the page to extract per URL, crawl health and retries.

The log holds replayed deliveries (identical rows sharing a page_id) and one URL that is
refetched constantly. Each operator first collapses replays with a hash distinct on the
columns it needs, then groups by URL with hash aggregates only, so the hot URL is
combined map-side instead of landing whole in one task. "Latest" is decided by a packed
(fetched_at, page_id) key, so late arrivals compete by fetch time, not arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinecat.functions.order import pack_long_pair
from cinecat.functions.text import RETRYABLE_STATUSES, url_host


def _distinct_pages(pages: DataFrame) -> DataFrame:
    return pages.select(
        "page_id",
        "url",
        "fetched_at",
        "status",
        ((F.col("status") == 200) & F.col("html").isNotNull()).alias("ok"),
        F.coalesce(F.col("html") == "", F.lit(True)).alias("empty_body"),
    ).distinct()


def _latest_key() -> F.Column:
    return pack_long_pair(F.unix_micros("fetched_at"), "page_id")


def latest_fetches(fetches: DataFrame) -> DataFrame:
    """url and page_id of each URL's latest fetch, from page_id, url and fetched_at."""
    return fetches.groupBy("url").agg(F.max_by("page_id", _latest_key()).alias("page_id"))


def latest_page_per_url(pages: DataFrame) -> DataFrame:
    """Per URL with a successful fetch: the latest successful page and the number of fetches."""
    ok_key = F.when(F.col("ok"), _latest_key())
    per_url = _distinct_pages(pages).groupBy("url").agg(
        F.max_by("page_id", ok_key).alias("page_id"),
        F.max_by("fetched_at", ok_key).alias("fetched_at"),
        F.max(ok_key).alias("k"),
        F.count(F.lit(1)).alias("fetches"),
    )
    return per_url.filter(F.col("k").isNotNull()).select("url", "page_id", "fetched_at", "fetches")


def fetch_status_summary(pages: DataFrame) -> DataFrame:
    """Per host and status: pages, distinct URLs and pages with an empty or missing body."""
    distinct = _distinct_pages(pages).select(url_host("url").alias("host"), "status", "url", "empty_body")
    per_url = distinct.groupBy("host", "status", "url").agg(
        F.count(F.lit(1)).alias("pages"), F.count_if("empty_body").alias("empty")
    )
    return per_url.groupBy("host", "status").agg(
        F.sum("pages").cast("long").alias("pages"),
        F.count(F.lit(1)).alias("urls"),
        F.sum("empty").cast("long").alias("empty_bodies"),
    )


def retry_queue(pages: DataFrame) -> DataFrame:
    """URLs with a retryable failure and no successful fetch ever, with the latest attempt."""
    retryable = F.col("status").isin(list(RETRYABLE_STATUSES))
    per_url = _distinct_pages(pages).groupBy("url").agg(
        F.count_if(retryable).cast("long").alias("failures"),
        F.max("ok").alias("succeeded"),
        F.max_by("status", _latest_key()).alias("last_status"),
        F.max_by("fetched_at", _latest_key()).alias("last_fetched_at"),
    )
    return per_url.filter((F.col("failures") > 0) & ~F.col("succeeded")).select(
        "url", "failures", "last_status", "last_fetched_at"
    )


def dedup_pages(pages: DataFrame) -> DataFrame:
    """One row per page_id, replays dropped, every field unchanged."""
    return pages.select("page_id", "url", "fetched_at", "status", "html").distinct()
