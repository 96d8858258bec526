"""Crawl-state queries against brute-force sets built from the same tables."""

import datetime as dt
import tempfile

import pytest

from builders import feeds, pages
from cinecat.operators import links
from cinecat.plans import page_jobs
from cinecat.sources.tables import read_table


@pytest.fixture(scope="module")
def base(spark, tables_dir):
    links = {r.url: r for r in page_jobs.new_links(spark, tables_dir).collect()}
    pages = read_table(spark, tables_dir, "fetched_pages").collect()
    seen = {r.url: r for r in read_table(spark, tables_dir, "seen_urls").collect()}
    return links, pages, seen


def test_unfetched_links_are_links_without_a_successful_fetch(spark, tables_dir, base):
    links, pages, _ = base
    ok = {p.url for p in pages if p.status == 200 and p.html is not None}
    expected = {(u, r.source) for u, r in links.items() if u not in ok}
    got = {(r.url, r.source) for r in page_jobs.unfetched_links(spark, tables_dir).collect()}
    assert got == expected


def test_update_seen_urls_keeps_state_and_adds_new_links(spark, tables_dir, base):
    links, pages, seen = base
    fetched_at = {p.page_id: p.fetched_at for p in pages}
    state = tempfile.mkdtemp(prefix="cinecat-state-")
    got = {r.url: (r.source, r.first_seen) for r in page_jobs.update_seen_urls(spark, tables_dir, state_dir=state).collect()}
    expected = {u: (r.source, r.first_seen) for u, r in seen.items()}
    for u, r in links.items():
        expected.setdefault(u, (r.source, fetched_at[r.first_page_id]))
    assert got == expected
    again = {r.url: (r.source, r.first_seen) for r in page_jobs.update_seen_urls(spark, tables_dir, state_dir=state).collect()}
    assert again == got


def test_resume_lists_links_not_in_saved_state(spark, tables_dir, base):
    links, _, seen = base
    expected = {(u, r.source, r.first_page_id, r.first_pos) for u, r in links.items() if u not in seen}
    got = {tuple(r) for r in page_jobs.resume_crawl_after_stop(spark, tables_dir).collect()}
    assert got == expected


def test_relative_links_of_the_saved_state_are_repaired_once(spark):
    day = dt.datetime(2026, 1, 1)
    rows = [("http://m.test/film/1", "mtime", None), ("/film/1", "mtime", day), ("film/1?x=1", "mtime", None), ("/film/1", "gone", day),
            ("//cdn.test/a", "mtime", day), ("https://x.test/", "b", day), ("https://x.test/", "a", None)]
    state = spark.createDataFrame(rows, "url string, source string, first_seen timestamp")
    config = feeds(spark, [("f", "mtime", "http://m.test/list/{n}/?a", 1, 1, 1, ["a"], None), ("g", "mtime", "http://m.test/new", 1, 1, 1, ["a"], None)])
    repaired = links.repair_seen_urls(state, config)
    got = {r.url: (r.source, r.first_seen, r.entries) for r in repaired.collect()}
    assert got == {"http://m.test/film/1": ("mtime", day, 2), "http://m.test/film/1?x=1": ("mtime", None, 1), "/film/1": ("gone", day, 1),
                   "http://cdn.test/a": ("mtime", day, 1), "https://x.test/": ("a", day, 2)}
    again = links.repair_seen_urls(repaired.select("url", "source", "first_seen"), config)
    assert {r.url: (r.source, r.first_seen) for r in again.collect()} == {u: v[:2] for u, v in got.items()}


def test_each_link_has_the_first_outcome_that_lost_it(spark):
    urls = ["stored", "unfetched", "failed", "unextracted", "rejected", "unstored"]
    found = spark.createDataFrame([(u, "mtime") for u in urls], "url string, source string")
    log = pages(spark, [(1, "stored", None, 404), (2, "failed", None, 200), (3, "failed", "x", 500), (4, "unextracted", "x"),
                        (5, "rejected", "x"), (6, "unstored", "x"), (7, "unstored", None, 503)])
    extracted = spark.createDataFrame([("rejected", " "), ("rejected", None), ("unstored", None), ("unstored", "甲")], "url string, title string")
    stored = spark.createDataFrame([("stored",), ("stored",), ("else",)], "url string")
    assert {r.url: r.outcome for r in links.link_outcomes(found, log, extracted, stored).collect()} == {u: u for u in urls}
