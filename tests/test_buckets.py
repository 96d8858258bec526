"""The streamed catalog in buckets: small batches touch few files, any order gives the batch result."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from builders import records
from cinecat.operators.catalog import admitted_versions, upsert_movie_catalog
from cinecat.plans.movie_jobs import catalog_schema, merge_into_buckets
from cinecat.sources import buckets
from compare import rows_of


def made_up_records(n=400):
    return [{"seq": i, "url": f"http://x.test/{i * 7 % 90}", "title": ["甲", "乙", " ", None][i % 4], "crawl_time": f"2024-01-0{i * 5 % 9 + 1} 00:00:00",
             "genres": ["剧情"] * (i % 3), "rating": str(i % 10), "source": "mtime"} for i in range(n)]


def catalog(spark, root):
    return rows_of(buckets.read_buckets(spark, root, "catalog", catalog_schema()).collect())


def test_batches_in_any_order_and_twice_equal_one_batch(spark):
    rows, root = made_up_records(), tempfile.mkdtemp(prefix="cinecat-buckets-")
    for part in (rows[250:], rows[:150], rows[100:260], rows[:150], [], [rows[2]]):
        merge_into_buckets(spark, admitted_versions(records(spark, part)), root, buckets=8)
    whole = upsert_movie_catalog(records(spark, rows)).select(*catalog_schema().names)
    assert catalog(spark, root) == rows_of(whole.collect())


def test_a_small_batch_leaves_other_buckets_files_alone(spark):
    root = tempfile.mkdtemp(prefix="cinecat-buckets-")
    merge_into_buckets(spark, admitted_versions(records(spark, made_up_records())), root, buckets=8)
    before = buckets.manifest(spark, root)
    assert {b for _, b in before} == set(range(8))
    files = {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(f"{root}/data") for f in names}
    late = {"seq": 9_000, "url": "http://x.test/7", "title": "丙", "crawl_time": "2025-01-01 00:00:00"}
    # The number of buckets is the stored table's, whatever a later caller asks for.
    merge_into_buckets(spark, admitted_versions(records(spark, [late])), root, buckets=3)
    touched = spark.range(1).select(buckets.bucket_of(F.lit("http://x.test/7"), 8)).head()[0]
    after = buckets.manifest(spark, root)
    assert {key for key in before if before[key] != after[key]} == {("catalog", touched), ("ledger", touched)}
    assert all(os.stat(f).st_mtime_ns == t for f, t in files.items())
    assert ("http://x.test/7", "丙") in {r[:2] for r in catalog(spark, root)}
