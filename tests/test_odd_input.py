"""Odd but allowed input: broken links, deep markup, large or unusual snapshots, repeated runs.

All pages and records below are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import feeds, files, pages, records
from cinecat.functions import html as H
from cinecat.operators import extract, insights, links, records as record_ops
from cinecat.plans import movie_jobs, page_jobs, snapshot_jobs
from cinecat.sources import snapshots
from cinecat.sources.tables import read_table

FEED = ("f", "mtime", "http://l.test/{n}", 1, 1, 1, ["a"], None)


def test_one_malformed_link_costs_no_other(spark):
    body = '<a href="http://[bad">x</a><a href>y</a><a>z</a><a href="/m/1/">ok</a>'
    got = links.extract_links(pages(spark, [(1, "http://l.test/1", body)]), feeds(spark, [FEED])).collect()
    assert [(r.pos, r.url) for r in got] == [(2, "http://l.test/m/1/")]


def test_deeply_nested_block_is_extracted(spark):
    body = '<h1>丁</h1><div id="Zoom">◎年　　代　2019<br>' + "<b>" * 5000 + "x</div>"
    page = pages(spark, [(1, "https://www.dytt.test/html/gndy/dyzz/20190101/1.html", body)])
    assert H.outer_html(H.parse(body)).count("<b>") == 5000
    raw = extract.raw_extract(iter([page.select("page_id", "url", F.lit("dytt").alias("source"), "html").toArrow().to_batches()[0]]))
    (batch,) = raw
    assert batch.to_pydict()["error"] == [None]


def test_feed_without_pages_has_no_seeds(spark):
    assert links.seed_pages(feeds(spark, [(*FEED[:5], 0, *FEED[6:])])).count() == 0


def test_resuming_twice_queues_links_once(spark, tables_dir, tmp_path):
    first = page_jobs.resume_crawl_after_stop(spark, tables_dir, out_dir=str(tmp_path)).count()
    assert first > 0 and page_jobs.resume_crawl_after_stop(spark, tables_dir, out_dir=str(tmp_path)).count() == 0


def test_snapshot_never_mixes_with_an_older_one(spark, tables_dir, tmp_path):
    movie_jobs.write_snapshot(spark, tables_dir, out_dir=str(tmp_path))
    with pytest.raises(FileExistsError):
        movie_jobs.write_snapshot(spark, tables_dir, out_dir=str(tmp_path))
    assert len(list(tmp_path.iterdir())) == 1


def test_nothing_rejected_gives_no_rows(spark, tmp_path):
    records(spark, [{"seq": 1, "title": "甲"}]).write.parquet(str(tmp_path / "movie_records.parquet"))
    assert movie_jobs.rejected_records(spark, str(tmp_path)).count() == 0


def file_row(body, name="movies_1_items_20260101_000000.json"):
    return f"/s/{name}", name, len(body), dt.datetime(2026, 1, 1), body


def test_snapshot_elements_are_published_as_they_are(spark, tmp_path):
    files(spark, [file_row("[1, 2]")]).write.parquet(str(tmp_path / "snapshot_files.parquet"))
    (row,) = snapshot_jobs.publish_latest_snapshot(spark, str(tmp_path)).collect()
    assert row.records == 2


@pytest.mark.parametrize("body, ok", [
    ('[{"title": "a", "title": "b"}]', True), ("[]", True), ('[{"title": "a"', False), ('["{}"]', False), ("{}", False)])
def test_readable_snapshots(spark, body, ok):
    (row,) = snapshots.snapshot_status(files(spark, [file_row(body)])).collect()
    assert row.ok == ok


def test_very_long_value_is_read(spark):
    body = F.concat(F.lit('[{"title": "'), F.repeat(F.lit("x"), 25_000_000), F.lit('"}]'))
    large = files(spark, [file_row("")]).withColumn("body", body)
    assert snapshots.read_movies(large, "/s/movies_1_items_20260101_000000.json").select(F.length("title")).first()[0] == 25_000_000


def test_unknown_source_or_year_is_no_duplicate(spark):
    rows = [("甲", "2019", "maoyan"), ("甲", "2019", None), ("乙", None, "maoyan"), ("乙", None, "mtime"),
            ("丙", "2019", "maoyan"), ("丙", "2019", "mtime")]
    found = insights.duplicate_films_across_sites(records(
        spark, [{"seq": i, "title": t, "year": y, "source": s} for i, (t, y, s) in enumerate(rows)])).collect()
    assert [(r.title, r.sources, r.records) for r in found] == [("丙", ["maoyan", "mtime"], 2)]


def test_cap_cuts_within_ranges_first(spark, tables_dir):
    plan = record_ops.cap_movies(read_table(spark, tables_dir, "movie_records"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Window ") == 2 and plan.count("Exchange hashpartitioning(snapshot#") == 3
