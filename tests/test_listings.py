"""Listing history and referrers against plain Python over the extracted links."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest

from builders import feeds, pages
from cinecat.operators import links, listings
from cinecat.plans import page_jobs
from cinecat.sources.tables import read_table
from compare import rows_of
from conftest import data_root

START = dt.datetime(2026, 1, 1)
FEEDS = [("hot", "maoyan", "http://m.test/list?p={n}", 1, 1, 2, ["a"], None), ("new", "mtime", "http://t.test/new/{n}", 1, 1, 1, ["a"], "/")]


def expected(spark, folder):
    """Both results, from the links and kinds that other jobs give for the same tables."""
    log = {r.page_id: r for r in read_table(spark, folder, "fetched_pages").select("page_id", "url", "fetched_at", "status", "html").collect()}
    feed_of = {r.url: r.feed for r in page_jobs.seed_pages(spark, folder).collect()}
    shown = {(r.page_id, r.url) for r in page_jobs.extract_links(spark, folder).select("page_id", "url").collect()}
    current = {}
    for p in log.values():
        if p.url in feed_of and p.status == 200 and p.html is not None:
            current[p.url] = max(current.get(p.url, (START, -1)), (p.fetched_at, p.page_id))
    now = {page_id for _, page_id in current.values()}
    by_film, by_url = defaultdict(list), defaultdict(list)
    for page_id, url in shown:
        by_film[feed_of[log[page_id].url], url].append(log[page_id])
        by_url[url].append(log[page_id])
    history = [(feed, url, len(seen), min(p.fetched_at for p in seen), max(p.fetched_at for p in seen), any(p.page_id in now for p in seen))
               for (feed, url), seen in by_film.items()]
    referrers = []
    for r in page_jobs.route_pages(spark, folder).filter("kind = 'detail'").collect():
        before = [(p.fetched_at, p.page_id) for p in by_url[r.url] if p.fetched_at < log[r.page_id].fetched_at]
        at, page_id = max(before, default=(None, None))
        referrers.append((r.page_id, r.url, page_id, page_id and feed_of[log[page_id].url], at))
    return history, referrers


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_and_referrers_equal_plain_python(spark, folder):
    tables = os.path.join(data_root(), folder)
    history, referrers = expected(spark, tables)
    got = page_jobs.film_list_history(spark, tables)
    assert got.columns == ["feed", "url", "listings", "first_listed", "last_listed", "listed_now"]
    assert rows_of(got.collect()) == rows_of(history)
    got = page_jobs.fetch_referrers(spark, tables)
    assert got.columns == ["page_id", "url", "list_page_id", "feed", "listed_at"]
    assert rows_of(got.collect()) == rows_of(referrers)


def test_a_fetch_takes_the_latest_earlier_listing_however_old(spark):
    film, one, two = "http://m.test/film/1", "http://m.test/list?p=1", "http://m.test/list?p=2"
    link, days = f'<a href="{film}">x</a>', dt.timedelta(days=1)
    log = pages(spark, [
        (9, one, link, 200, START), (4, two, link, 200, START), (5, one, link + link, 200, START + 3 * days), (5, one, link + link, 200, START + 3 * days),
        (6, one, "no films", 200, START + 5 * days), (20, film, None, 404, START), (21, film, "x", 200, START + days * 2),
        (22, film, "x", 200, START + 3 * days), (23, film, "x", 200, START + 3 * days + dt.timedelta(microseconds=1)), (24, film, "x", 200, START + 90 * days)])
    got = {r.page_id: r.list_page_id for r in listings.fetch_referrers(log, feeds(spark, FEEDS)).collect()}
    assert got == {20: None, 21: 9, 22: 9, 23: 5, 24: 5}
    (row,) = listings.film_list_history(log, feeds(spark, FEEDS)).collect()
    # The film left the first list page, but the second still shows it.
    assert (row.feed, row.listings, row.first_listed, row.listed_now) == ("hot", 3, START, True)


def test_no_pages_no_listings(spark):
    none = pages(spark, [])
    assert listings.film_list_history(none, feeds(spark, FEEDS)).count() == listings.fetch_referrers(none, feeds(spark, FEEDS)).count() == 0
    assert links.new_links(none, feeds(spark, FEEDS)).count() == 0
