"""Link discovery: seed list pages, links found on them, the deduplicated frontier,
page routing, and merges with the saved crawl state.

The expanded list-page table is configuration-sized (feeds times pages); it is broadcast
after its size is checked, so joining the fetch log against it never shuffles the log, and
the constantly refetched first list page cannot skew a partition.
"""

from __future__ import annotations

from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinecat.functions.order import broadcast_if_small, pack_order, unpack_major, unpack_minor
from cinecat.functions.text import is_admitted_title, strip_ws
from cinecat.operators.extract import link_rows
from cinecat.session import ship_package

# Above this many list URLs the join with the fetch log is left to the planner.
MAX_BROADCAST_SEEDS = 200_000


def seed_pages(feeds: DataFrame) -> DataFrame:
    """One row per feed and page number i = 1..pages, with the list URL to fetch."""
    pages = feeds.filter("pages >= 1").select(
        "feed", "source", "url_template", "first_value", "step",
        F.explode(F.sequence(F.lit(1), F.col("pages"))).alias("page"),
    )
    n = (F.col("first_value") + (F.col("page") - 1) * F.col("step")).cast("string")
    return pages.select(
        "feed", "source", F.col("page").cast("int").alias("page"), F.replace("url_template", F.lit("{n}"), n).alias("url")
    )


def list_urls(feeds: DataFrame) -> DataFrame:
    """Each list URL with its feed's source and link rules."""
    rules = feeds.select("feed", "link_selectors", "link_prefix")
    return seed_pages(feeds).join(rules, "feed").select("url", "feed", "source", "link_selectors", "link_prefix")


def successful(pages: DataFrame) -> Column:
    return (F.col("status") == 200) & F.col("html").isNotNull()


def list_pages(pages: DataFrame, feeds: DataFrame) -> DataFrame:
    """Successful fetches of list URLs, carrying the feed's source and link rules."""
    seeds = broadcast_if_small(list_urls(feeds), MAX_BROADCAST_SEEDS)
    ok = pages.filter(successful(pages)).select("page_id", "url", "fetched_at", "html")
    return ok.join(seeds, "url")


def filter_links(rows: DataFrame) -> DataFrame:
    """Keep links whose raw href is non-empty and starts with the feed's prefix, if any.

    The test is on the raw href, so an absolute link fails a relative prefix.
    """
    return rows.filter(
        (F.col("href") != "") & (F.col("link_prefix").isNull() | F.col("href").startswith(F.col("link_prefix")))
    )


@F.pandas_udf(T.StringType())
def _urljoin(base: pd.Series, href: pd.Series) -> pd.Series:
    return pd.Series([None if b is None or h is None else urljoin(b, h) for b, h in zip(base, href)])


def resolve_links(df: DataFrame, base: str = "page_url", href: str = "href", out: str = "url") -> DataFrame:
    """Resolve hrefs against base URLs (RFC 3986 reference resolution), in Arrow batches.

    Link extraction resolves inside its own Python stage; this serves links stored elsewhere.
    """
    ship_package(df.sparkSession)
    return df.withColumn(out, _urljoin(F.col(base), F.col(href)))


def extract_links(pages: DataFrame, feeds: DataFrame) -> DataFrame:
    """Kept links of every list page: non-empty, matching the feed's prefix, resolved.

    One row per distinct (page_id, pos); replayed list pages collapse after extraction.
    """
    return delivered_links(pages, feeds).distinct()


def delivered_links(pages: DataFrame, feeds: DataFrame) -> DataFrame:
    """Kept links of every delivery of a list page, so a replayed page's links repeat."""
    rows = link_rows(list_pages(pages, feeds)).filter(F.col("error").isNull())
    return filter_links(rows).select("page_id", "pos", "source", "href", "url", "fetched_at")


def first_occurrences(links: DataFrame) -> DataFrame:
    """One row per resolved URL: source, page_id, pos and fetch time of its first occurrence
    by (page_id, pos). Repeated links, also of replayed pages, combine map-side."""
    key = pack_order("page_id", "pos")
    agg = links.groupBy("url").agg(F.min(F.struct(key.alias("k"), "source", "fetched_at")).alias("f"))
    return agg.select(
        "url",
        F.col("f.source").alias("source"),
        unpack_major("f.k").alias("first_page_id"),
        unpack_minor("f.k").alias("first_pos"),
        F.col("f.fetched_at").alias("first_fetched_at"),
    )


def new_links(pages: DataFrame, feeds: DataFrame) -> DataFrame:
    """Deduplicated discovered links: each resolved URL once, at its first occurrence."""
    return first_occurrences(delivered_links(pages, feeds)).select("url", "source", "first_page_id", "first_pos")


def route_pages(pages: DataFrame, feeds: DataFrame, links: DataFrame | None = None) -> DataFrame:
    """Kind of every fetched page: 'list' (with feed and source), 'detail' (with the source
    of the link that led to it) or 'other'."""
    distinct_pages = pages.select("page_id", "url").distinct()
    seeds = broadcast_if_small(seed_pages(feeds).select("url", "feed", "source"), MAX_BROADCAST_SEEDS)
    routed = distinct_pages.join(seeds, "url", "left")
    is_list = routed.filter(F.col("feed").isNotNull()).select(
        "page_id", "url", F.lit("list").alias("kind"), "feed", "source"
    )
    rest = routed.filter(F.col("feed").isNull()).select("page_id", "url")
    frontier = (links if links is not None else new_links(pages, feeds)).select(
        "url", F.col("source").alias("link_source")
    )
    detail_or_other = rest.join(frontier, "url", "left").select(
        "page_id",
        "url",
        F.when(F.col("link_source").isNotNull(), "detail").otherwise("other").alias("kind"),
        F.lit(None).cast("string").alias("feed"),
        F.col("link_source").alias("source"),
    )
    return is_list.unionByName(detail_or_other)


def fetched_ok_urls(pages: DataFrame) -> DataFrame:
    return pages.filter(successful(pages)).select("url").distinct()


def unfetched_links(pages: DataFrame, feeds: DataFrame) -> DataFrame:
    """Discovered links never fetched successfully: the work left after a stop."""
    return new_links(pages, feeds).join(fetched_ok_urls(pages), "url", "left_anti").select("url", "source")


def merge_seen_urls(seen: DataFrame, discovered: DataFrame) -> DataFrame:
    """Saved crawl state plus newly discovered links; existing entries stay unchanged.

    discovered needs url, source and first_fetched_at (its first occurrence's fetch time).
    """
    fresh = discovered.join(seen.select("url"), "url", "left_anti").select(
        "url", "source", F.col("first_fetched_at").alias("first_seen")
    )
    return seen.select("url", "source", "first_seen").unionByName(fresh)


def update_seen_urls(pages: DataFrame, feeds: DataFrame, seen: DataFrame) -> DataFrame:
    return merge_seen_urls(seen, first_occurrences(delivered_links(pages, feeds)))


def repair_seen_urls(seen: DataFrame, feeds: DataFrame) -> DataFrame:
    """The saved crawl state with full URLs only, one row each.

    Older entries hold a link as it stood in the page. They are resolved against the root of
    their source's site, and entries that turn out to be the same URL become one: the smallest
    source, the earliest known time and the number of entries. Sources without a feed keep
    their links as they are.
    """
    # One row per site.
    roots = feeds.groupBy("source").agg(F.min(
        F.concat(F.regexp_extract("url_template", r"^[^:]+://[^/?#]+", 0), F.lit("/"))).alias("root"))
    full = F.col("url").startswith("http://") | F.col("url").startswith("https://")
    whole, hrefs = seen.filter(full), seen.filter(~full).join(roots, "source", "left")
    resolved = resolve_links(hrefs, base="root", href="url", out="resolved").withColumn("url", F.coalesce("resolved", "url"))
    columns = ["url", "source", "first_seen"]
    return whole.select(*columns).unionByName(resolved.select(*columns)).groupBy("url").agg(
        F.min("source").alias("source"), F.min("first_seen").alias("first_seen"), F.count("*").alias("entries"))


def link_outcomes(links: DataFrame, pages: DataFrame, extracted: DataFrame, stored: DataFrame) -> DataFrame:
    """Each link with the first stage that lost it, or 'stored'.

    links has url and source; extracted has url and title of the records taken from pages;
    stored has the catalog's url. Each side is reduced to one row per URL before it is joined.
    """
    fetched = pages.groupBy("url").agg(F.bool_or(successful(pages)).alias("ok"))
    titles = extracted.groupBy("url").agg(F.bool_or(is_admitted_title(strip_ws("title"))).alias("good"))
    known = stored.select("url", F.lit(True).alias("stored")).distinct()
    outcome = (
        F.when(F.col("stored"), "stored").when(F.col("ok").isNull(), "unfetched").when(~F.col("ok"), "failed")
        .when(F.col("good").isNull(), "unextracted").when(~F.col("good"), "rejected").otherwise("unstored"))
    return links.join(fetched, "url", "left").join(titles, "url", "left").join(known, "url", "left").select(
        "url", "source", outcome.alias("outcome"))
