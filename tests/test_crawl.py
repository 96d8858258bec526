"""The whole crawl over stored pages, with and without a record cap."""

import tempfile

from cinecat.plans import crawl_jobs, page_jobs
from cinecat.schema import EXTRACTED_SCHEMA
from cinecat.sources.tables import read_table


def test_crawl_admits_frontier_pages_and_writes_outputs(spark, tables_dir):
    out = tempfile.mkdtemp(prefix="cinecat-crawl-")
    (row,) = crawl_jobs.crawl_snapshot_from_pages(spark, tables_dir, out_dir=out).collect()
    frontier = {r.url for r in page_jobs.new_links(spark, tables_dir).collect()}
    fetched = read_table(spark, tables_dir, "fetched_pages").filter("status = 200 and html is not null")
    latest = {}
    for r in fetched.select("url", "fetched_at", "page_id").collect():
        latest[r.url] = max(latest.get(r.url, (r.fetched_at, r.page_id)), (r.fetched_at, r.page_id))
    records = [r for r in page_jobs.union_sources(spark, tables_dir).collect() if latest[r.url][1] == r.page_id]
    admitted = [r for r in records if r.url in frontier and r.title not in ("", "未知电影")]
    assert len(admitted) == len({r.url for r in admitted})
    assert row.links == len(frontier)
    assert row.movies_count == len(admitted)
    assert row.snapshot == f"movies_{len(admitted)}_items_20261231_235959.json"
    assert spark.read.text(f"{out}/genre_statistics.json").count() == 1
    assert len(EXTRACTED_SCHEMA.fields) == 14


def test_crawl_cap_keeps_first_pages(spark, tables_dir):
    out = tempfile.mkdtemp(prefix="cinecat-crawl-")
    (row,) = crawl_jobs.crawl_snapshot_from_pages(spark, tables_dir, cap=10, out_dir=out).collect()
    assert row.movies_count == 10
    written = spark.read.json(f"{out}/snapshots/{row.snapshot}")
    assert written.count() == 10
