"""The streamed work list: starts from saved state, survives restarts, equals plain Python."""

from __future__ import annotations

import os
import tempfile
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from cinecat.functions.text import RETRYABLE_STATUSES
from cinecat.plans import page_jobs, stream_jobs
from cinecat.sources.tables import read_stream, read_table
from conftest import data_root


def expected(spark, tables):
    tries = defaultdict(dict)
    for r in read_table(spark, tables, "fetched_pages").select("page_id", "url", "status", "html").collect():
        tries[r.url][r.page_id] = r.status, r.html is not None
    known = {r.url: r.source for r in page_jobs.new_links(spark, tables).collect()}
    known |= {r.url: r.source for r in page_jobs.repair_seen_urls(spark, tables).collect()}
    out = []
    for url, source in known.items():
        results = list(tries[url].values())
        if not results:
            state = "queued"
        elif (200, True) in results:
            state = "done"
        else:
            state = "retry" if len(results) <= 3 and all(s in RETRYABLE_STATUSES for s, _ in results) else "failed"
        out.append((url, source, state, len(results)))
    return sorted(out)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_work_list_over_restarts_equals_plain_python(spark, folder):
    tables = os.path.join(data_root(), folder)
    log = pq.read_table(os.path.join(tables, "fetched_pages.parquet"))
    landing, work = (tempfile.mkdtemp(prefix="cinecat-frontier-") for _ in range(2))
    half = log.num_rows // 2
    # The later half arrives first.
    for i, part in enumerate((log.slice(half), log.slice(0, half))):
        pq.write_table(part, f"{landing}/part-{i}.parquet")
        got = stream_jobs.stream_crawl_frontier(spark, tables, work=work, pages=read_stream(spark, landing, "fetched_pages"))
    assert got.columns == ["url", "source", "state", "attempts"]
    assert sorted(map(tuple, got.collect())) == expected(spark, tables)
    new = [r.url for r in spark.read.parquet(f"{work}/discovered").filter("new").collect()]
    saved = {r.url for r in page_jobs.repair_seen_urls(spark, tables).collect()}
    assert len(new) == len(set(new)) and not saved & set(new)
    assert set(new) == {r.url for r in page_jobs.new_links(spark, tables).collect()} - saved
