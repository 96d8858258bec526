"""Which films the sites' lists showed, when, and which listing led to each fetch."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinecat.functions.order import broadcast_if_small, checkpointed
from cinecat.operators.extract import link_rows
from cinecat.operators.links import MAX_BROADCAST_SEEDS, filter_links, list_pages, seed_pages

#: Seconds of a link's history that one task puts in order when fetches look for their listing.
HISTORY_SPAN = 3600


def listings(pages: DataFrame, feeds: DataFrame) -> DataFrame:
    """Each link of each list page once: url, feed, page_id and fetched_at of the list page."""
    rows = filter_links(link_rows(list_pages(pages, feeds)).filter("error is null"))
    return rows.select("url", "feed", "page_id", "fetched_at").distinct()


def film_list_history(pages: DataFrame, feeds: DataFrame) -> DataFrame:
    """How long each film stayed on each feed's lists, and whether it is there now.

    A list URL's current page is its latest fetch, whether or not it has any links, so a film
    that dropped off shows as gone. Late and repeated deliveries count by their fetch time.
    """
    latest = F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id")
    # One row per list URL.
    current = list_pages(pages, feeds).select("url", "page_id", "fetched_at").groupBy("url").agg(latest)
    shown = listings(pages, feeds).join(current.select("page_id", F.lit(True).alias("now")), "page_id", "left")
    return shown.groupBy("feed", "url").agg(
        F.count("*").alias("listings"), F.min("fetched_at").alias("first_listed"), F.max("fetched_at").alias("last_listed"),
        F.coalesce(F.bool_or("now"), F.lit(False)).alias("listed_now"))


def fetch_referrers(pages: DataFrame, feeds: DataFrame) -> DataFrame:
    """For every fetch of a film page, the latest earlier list page that links to it.

    Fetches and listings of a URL are put in one order, and each fetch takes the last listing
    before it. A constantly listed URL has a very long history, so it is ordered in spans of
    time: only the last listing of each span is passed on to later ones.
    """
    shown = checkpointed(listings(pages, feeds))
    seeds = broadcast_if_small(seed_pages(feeds).select("url"), MAX_BROADCAST_SEEDS)
    fetches = pages.select("page_id", "url", "fetched_at").distinct().join(seeds, "url", "left_anti").join(
        shown.select("url").distinct(), "url", "left_semi")

    listing = F.struct("fetched_at", "page_id", "feed").alias("listing")
    events = fetches.select("url", "fetched_at", F.col("page_id").alias("fetch"), F.lit(None).alias("listing")).unionByName(
        shown.select("url", "fetched_at", F.lit(None).alias("fetch"), listing))
    events = events.withColumns({"at": F.unix_micros("fetched_at"), "span": F.floor(F.unix_seconds("fetched_at") / HISTORY_SPAN)})
    # Strictly earlier: up to one microsecond before.
    here = F.max("listing").over(Window.partitionBy("url", "span").orderBy("at").rangeBetween(Window.unboundedPreceding, -1))
    before = F.max("last").over(Window.partitionBy("url").orderBy("span").rowsBetween(Window.unboundedPreceding, -1))
    spans = events.groupBy("url", "span").agg(F.max("listing").alias("last")).select("url", "span", before.alias("before"))
    found = events.withColumn("here", here).filter("fetch is not null").join(spans, ["url", "span"])
    return found.withColumn("referrer", F.coalesce("here", "before")).select(
        F.col("fetch").alias("page_id"), "url", F.col("referrer.page_id").alias("list_page_id"), "referrer.feed",
        F.col("referrer.fetched_at").alias("listed_at"))
