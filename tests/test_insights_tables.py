"""Genre spellings and crawl lags against plain Python over the same tables."""

import datetime as dt
import statistics
import unicodedata
from collections import Counter, defaultdict

import pytest

from cinecat.plans import movie_jobs, page_jobs
from cinecat.sources.tables import read_table


def test_genres_get_one_spelling_each(spark, tables_dir):
    cleaned = {(r.snapshot, r.seq): r.genres for r in movie_jobs.clean_movies(spark, tables_dir).collect()}
    counts = Counter(g for genres in cleaned.values() for g in genres or [])
    same = defaultdict(list)
    for label in counts:
        same[unicodedata.normalize("NFKC", label).casefold().strip()].append(label)
    spelling = {g: min(group, key=lambda x: (-counts[x], x)) for group in same.values() for g in group}
    got = movie_jobs.normalize_genres(spark, tables_dir).collect()
    assert len(got) == len(cleaned)
    for r in got:
        genres = cleaned[r.snapshot, r.seq]
        assert r.genres == (None if genres is None else list(dict.fromkeys(spelling[g] for g in genres)))


@pytest.mark.parametrize("zone", ["UTC", "Asia/Shanghai"])
def test_crawl_lags(spark, tables_dir, zone):
    pages = {r.page_id: r.s for r in read_table(spark, tables_dir, "fetched_pages").selectExpr("page_id", "unix_seconds(fetched_at) s").collect()}
    lags = defaultdict(list)
    for r in read_table(spark, tables_dir, "extraction_log").distinct().collect():
        if r.page_id in pages:
            local = dt.datetime.fromisoformat(r.crawl_time).replace(tzinfo=dt.timezone.utc).timestamp()
            lags[r.source or "unknown"].append(int(local) - r.utc_offset * 60 - pages[r.page_id])
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = {r.source: tuple(r)[1:] for r in page_jobs.crawl_lag_by_source(spark, tables_dir).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == {s: (len(x), pytest.approx(statistics.mean(x)), statistics.median(x), min(x), max(x)) for s, x in lags.items()}
