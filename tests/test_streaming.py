"""Streams equal their batch counterparts, also when input arrives in several runs."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from cinecat.operators import genres, links
from cinecat.plans import crawl_jobs, page_jobs, stream_jobs
from cinecat.sources.tables import read_stream, read_table


@pytest.fixture(scope="module")
def landing(tables_dir):
    """fetched_pages split into three files, to arrive one by one."""
    table = pq.read_table(os.path.join(tables_dir, "fetched_pages.parquet"))
    folder = tempfile.mkdtemp(prefix="cinecat-landing-")
    n = table.num_rows
    parts = [table.slice(0, n // 3), table.slice(n // 3, n // 3), table.slice(2 * (n // 3))]
    return folder, parts


def test_new_links_across_restarts_equal_batch(spark, tables_dir, landing):
    folder, parts = landing
    work = tempfile.mkdtemp(prefix="cinecat-stream-")
    for i, part in enumerate(parts):
        pq.write_table(part, os.path.join(folder, f"part-{i}.parquet"))
        src = read_stream(spark, folder, "fetched_pages", max_files_per_trigger=1)
        out = stream_jobs.stream_new_links(spark, tables_dir, work=work, pages=src)
    got = sorted((r.url, r.source) for r in out.collect())
    batch = links.new_links(read_table(spark, tables_dir, "fetched_pages"), read_table(spark, tables_dir, "list_feeds"))
    assert got == sorted((r.url, r.source) for r in batch.collect())
    assert len(got) == len({u for u, _ in got})


def test_movies_cap_holds_across_restart(spark, tables_dir):
    work = tempfile.mkdtemp(prefix="cinecat-stream-")
    first = stream_jobs.stream_movies(spark, tables_dir, cap=50, work=work).count()
    second = stream_jobs.stream_movies(spark, tables_dir, cap=50, work=work).count()
    assert first == second == 50


def test_movies_without_cap_equal_admitted_batch_records(spark, tables_dir):
    stream = stream_jobs.stream_movies(spark, tables_dir)
    batch = page_jobs.union_sources(spark, tables_dir).filter("title != '' AND title != '未知电影'")
    assert sorted(map(tuple, stream.collect())) == sorted(map(tuple, batch.collect()))


def test_genre_counts_equal_batch(spark, tables_dir):
    stream = {r.genre: r.n for r in stream_jobs.stream_genre_counts(spark, tables_dir).collect()}
    batch = {r.genre: r.n for r in genres.genre_record_counts(read_table(spark, tables_dir, "movie_records")).collect()}
    assert stream == batch


def test_dedup_pages_keeps_one_row_per_page(spark, tables_dir):
    out = stream_jobs.stream_dedup_pages(spark, tables_dir)
    raw = read_table(spark, tables_dir, "fetched_pages")
    assert out.count() == raw.select("page_id").distinct().count() == out.select("page_id").distinct().count()


def test_catalog_upsert_is_idempotent_and_equals_batch(spark, tables_dir):
    from cinecat.plans import movie_jobs

    work = tempfile.mkdtemp(prefix="cinecat-stream-")
    stream_jobs.stream_catalog_upsert(spark, tables_dir, work=work)
    again = stream_jobs.stream_catalog_upsert(spark, tables_dir, work=work)
    batch = movie_jobs.upsert_movie_catalog(spark, tables_dir)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, batch.collect()))


def test_batch_catalog_merge_twice_changes_nothing(spark, tables_dir):
    from cinecat.plans import movie_jobs

    root = tempfile.mkdtemp(prefix="cinecat-catalog-")
    first = sorted(map(tuple, movie_jobs.upsert_movie_catalog(spark, tables_dir, catalog_dir=root).collect()))
    second = sorted(map(tuple, movie_jobs.upsert_movie_catalog(spark, tables_dir, catalog_dir=root).collect()))
    assert first == second


def test_hourly_counts_sum_to_distinct_pages(spark, tables_dir):
    out = stream_jobs.stream_fetch_counts_hourly(spark, tables_dir)
    raw = read_table(spark, tables_dir, "fetched_pages")
    assert out.agg({"pages": "sum"}).collect()[0][0] == raw.select("page_id").distinct().count()


def _land_in_parts(tables_dir, name, parts):
    table = pq.read_table(os.path.join(tables_dir, f"{name}.parquet"))
    folder = tempfile.mkdtemp(prefix="cinecat-landing-")
    n = table.num_rows
    size = max(1, n // parts)
    slices = [table.slice(i * size, size if i < parts - 1 else n - i * size) for i in range(parts)]
    return folder, slices


def test_snapshot_ingest_processes_each_file_once_across_restarts(spark, tables_dir):
    from pyspark.sql import functions as F

    from cinecat.sources import snapshots

    folder, slices = _land_in_parts(tables_dir, "snapshot_files", 2)
    work = tempfile.mkdtemp(prefix="cinecat-stream-")
    for i, part in enumerate(slices):
        pq.write_table(part, os.path.join(folder, f"part-{i}.parquet"))
        src = read_stream(spark, folder, "snapshot_files", max_files_per_trigger=1)
        out = stream_jobs.stream_snapshot_ingest(spark, tables_dir, work=work, files=src)
    # A third run with no new files adds nothing.
    src = read_stream(spark, folder, "snapshot_files", max_files_per_trigger=1)
    out = stream_jobs.stream_snapshot_ingest(spark, tables_dir, work=work, files=src)
    files = read_table(spark, tables_dir, "snapshot_files")
    readable = snapshots.snapshot_candidates(files).filter(snapshots.readable("body"))
    expected = snapshots.parse_records(readable, strict=False, fields=stream_jobs.INGESTED_FIELDS, keep=("path",))
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, expected.collect()))
    quarantined = {r.path for r in spark.read.parquet(f"{work}/quarantine").collect()}
    bad = snapshots.snapshot_candidates(files).filter(~snapshots.readable("body"))
    assert quarantined == {r.path for r in bad.select("path").collect()}
    assert out.groupBy("path", "seq").count().filter(F.col("count") > 1).count() == 0


def test_hourly_counts_do_not_double_count_across_restarts(spark, tables_dir):
    from pyspark.sql import functions as F

    from cinecat.functions.text import status_class, url_host
    from cinecat.streaming.pipelines import utc_hour

    folder, slices = _land_in_parts(tables_dir, "fetched_pages", 3)
    work = tempfile.mkdtemp(prefix="cinecat-stream-")
    for i, part in enumerate(slices):
        pq.write_table(part, os.path.join(folder, f"part-{i}.parquet"))
        src = read_stream(spark, folder, "fetched_pages", max_files_per_trigger=1)
        out = stream_jobs.stream_fetch_counts_hourly(spark, tables_dir, work=work, pages=src)
    pages = read_table(spark, tables_dir, "fetched_pages").select("page_id", "url", "fetched_at", "status").distinct()
    batch = pages.groupBy(
        utc_hour("fetched_at").alias("hour"), url_host("url").alias("host"), status_class().alias("status_class")
    ).agg(F.count(F.lit(1)).alias("pages"))
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, batch.collect()))


def test_progress_counts_admitted_records(spark, tables_dir):
    (row,) = stream_jobs.stream_progress(spark, tables_dir, target=10).collect()
    admitted = page_jobs.union_sources(spark, tables_dir).filter("title != '' AND title != '未知电影'").count()
    assert (row.admitted, row.target, row.reached) == (admitted, 10, admitted >= 10)


def test_streamed_crawl_equals_batch_crawl(spark, tables_dir):
    got = {r.source: (r.records, r.links) for r in stream_jobs.stream_crawl_from_pages(spark, tables_dir).collect()}
    (batch,) = crawl_jobs.crawl_snapshot_from_pages(spark, tables_dir).collect()
    assert sum(records for records, _ in got.values()) == batch.movies_count
    assert sum(found for _, found in got.values()) == batch.links
    link_counts = {r.source: r["count"] for r in page_jobs.new_links(spark, tables_dir).groupBy("source").count().collect()}
    assert {s: found for s, (_, found) in got.items() if found} == link_counts


@pytest.mark.parametrize("job, table", [
    (stream_jobs.stream_dedup_pages, "fetched_pages"), (stream_jobs.stream_genre_counts, "movie_records"),
    (stream_jobs.stream_snapshot_ingest, "snapshot_files")])
def test_table_stored_as_folder_streams_like_a_file(spark, tables_dir, job, table):
    folder = tempfile.mkdtemp(prefix="cinecat-folders-")
    read_table(spark, tables_dir, table).repartition(3).write.parquet(f"{folder}/{table}.parquet")
    assert sorted(map(str, job(spark, folder).collect())) == sorted(map(str, job(spark, tables_dir).collect()))
