"""Streaming transformations: the batch operators re-expressed over unbounded inputs.

Each function maps a streaming DataFrame to a streaming DataFrame; cinecat.streaming.run
attaches sinks and checkpoints. State is kept only where the semantics need it:

- replay suppression keeps every page_id (or (snapshot, seq)) ever seen, and link
  deduplication every URL ever emitted. No watermark is used: late rows must still count,
  and a watermark would let a late replay or link through twice. Use the RocksDB state
  store for large runs, so state lives off-heap and checkpoints incrementally.
- aggregates keep one row per group (genre, or hour x host x class).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinecat.functions.order import broadcast_if_small
from cinecat.functions.text import is_admitted_title, non_null_items, status_class, url_host
from cinecat.operators.extract import finished_records, link_rows, raw_records
from cinecat.operators.links import MAX_BROADCAST_SEEDS, filter_links, list_urls, successful
from cinecat.sources.snapshots import snapshot_candidates


def unique_pages(pages: DataFrame) -> DataFrame:
    """Each fetch once: later deliveries of a page_id are dropped."""
    return pages.dropDuplicates(["page_id"])


def new_link_stream(pages: DataFrame, feeds: DataFrame) -> DataFrame:
    """Kept links of arriving list pages, each resolved URL emitted once, ever."""
    seeds = broadcast_if_small(list_urls(feeds), MAX_BROADCAST_SEEDS)
    lists = pages.filter(successful(pages)).select("page_id", "url", "fetched_at", "html").join(seeds, "url")
    rows = link_rows(lists).filter(F.col("error").isNull())
    return filter_links(rows).select("url", "source").dropDuplicates(["url"])


def admitted_record_stream(pages: DataFrame) -> DataFrame:
    """Extracted, cleaned and admitted records of arriving detail pages, one per page_id."""
    records = finished_records(raw_records(pages))
    return records.filter(is_admitted_title("title")).dropDuplicates(["page_id"])


def movie_stream(pages: DataFrame, cap: int | None = None) -> DataFrame:
    """Admitted records, up to cap rows in total when a cap is given.

    A streaming limit keeps its running count in the checkpoint, so the cap also holds
    across restarts. Each partition is first cut to cap rows locally, so the final
    single-partition step sees at most cap rows per partition, whatever the input size.
    """
    records = admitted_record_stream(pages)
    return records.limit(cap) if cap is not None else records


def progress_stream(pages: DataFrame, target: int) -> DataFrame:
    """Running count of admitted records against the target (complete output)."""
    counted = admitted_record_stream(pages).groupBy().agg(F.count(F.lit(1)).alias("admitted"))
    return counted.select(
        "admitted", F.lit(target).cast("long").alias("target"), (F.col("admitted") >= target).alias("reached")
    )


def genre_count_stream(records: DataFrame) -> DataFrame:
    """Records per genre (a repeat counts once), replays of a (snapshot, seq) dropped."""
    unique = records.select("snapshot", "seq", "genres").dropDuplicates(["snapshot", "seq"])
    genres = unique.select(F.explode(F.array_distinct(non_null_items("genres"))).alias("genre"))
    return genres.groupBy("genre").agg(F.count(F.lit(1)).alias("n"))


def utc_hour(ts: str) -> F.Column:
    """The timestamp truncated to its UTC hour, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(F.col(ts)) / 3600) * 3600)


def hourly_fetch_stream(pages: DataFrame) -> DataFrame:
    """Fetches per (hour, host, status class); late pages count in their own hour."""
    unique = unique_pages(pages.select("page_id", "url", "fetched_at", "status"))
    keyed = unique.select(
        utc_hour("fetched_at").alias("hour"), url_host("url").alias("host"), status_class().alias("status_class")
    )
    return keyed.groupBy("hour", "host", "status_class").agg(F.count(F.lit(1)).alias("pages"))


def snapshot_file_stream(files: DataFrame) -> DataFrame:
    """Arriving snapshot files restricted to movie snapshots, one row per path."""
    return snapshot_candidates(files).dropDuplicates(["path"])
