"""One-row reports agree with the queries they summarize."""

import pytest

from cinecat.operators import catalog, genres, reports
from cinecat.sources.tables import read_table


@pytest.fixture(scope="module")
def recs(spark, tables_dir):
    return read_table(spark, tables_dir, "movie_records")


def test_catalog_summary_matches_its_parts(recs):
    (row,) = reports.catalog_summary(recs).collect()
    assert row.movies_count == catalog.movie_count(recs).collect()[0].movies_count
    assert row.source_counts == {r.source: r.n for r in catalog.source_distribution(recs).collect()}
    assert row.genres_found == genres.genre_vocabulary(recs).count()
    top = genres.top_genres(recs).orderBy("rank").collect()
    assert [(g.genre, g.n, g.pct) for g in row.top_genres] == [(t.genre, t.n, t.pct) for t in top]


def test_genre_report_matches_its_parts(recs):
    (row,) = reports.genre_report(recs).collect()
    dist = {r.genre: r.n for r in genres.genre_distribution(recs).collect()}
    assert row.movies_count == catalog.movie_count(recs).collect()[0].movies_count
    assert row.genres_found == sorted(dist)
    assert row.genre_stats == dist
    assert row.genre_combinations == {r.combo: r.n for r in genres.top_combinations(recs).collect()}
