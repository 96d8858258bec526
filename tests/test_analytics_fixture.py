"""Hand-derived expectations on eight small records: duplicates, ties, absent versus
empty ratings, empty and NULL genre lists."""

import pytest

from builders import records
from cinecat.operators import catalog, genres, ratings

ROWS = [
    dict(seq=1, title="甲", genres=["科幻", "动作"], rating="9.1", source="maoyan"),
    dict(seq=2, title="乙", genres=["动作", "科幻"], rating="9.1", source="mtime"),
    dict(seq=3, title="丙", genres=["剧情"], rating="", source="maoyan"),
    dict(seq=4, title="丁", genres=["科幻", "剧情", "动作"], year="2019", source="dytt"),
    dict(seq=5, title="戊", genres=["喜剧", "喜剧"], rating="0", source="mtime"),
    dict(seq=6, title="己", genres=[], source="1905"),
    dict(seq=7, title="庚", year="2020", source="dytt"),
    dict(seq=8, title="辛", genres=["爱情"], rating="7.5", source="maoyan"),
]


@pytest.fixture(scope="module")
def recs(spark):
    # Every row twice: identical copies must collapse.
    return records(spark, ROWS + ROWS)


def test_distribution_counts_occurrences_with_first_seen_ties(recs):
    got = [(r.genre, r.n, r.pct, r.rank) for r in genres.genre_distribution(recs).orderBy("rank").collect()]
    assert got == [
        ("科幻", 3, 37.5, 1), ("动作", 3, 37.5, 2), ("剧情", 2, 25.0, 3), ("喜剧", 2, 25.0, 4), ("爱情", 1, 12.5, 5)
    ]


def test_movie_counts_count_repeats_once(recs):
    got = [(r.genre, r.n) for r in genres.genre_movie_counts(recs).orderBy("rank").collect()]
    assert got == [("动作", 3), ("科幻", 3), ("剧情", 2), ("喜剧", 1), ("爱情", 1)]


def test_source_distribution(recs):
    got = {r.source: r.n for r in catalog.source_distribution(recs).collect()}
    assert got == {"maoyan": 3, "mtime": 2, "dytt": 2, "1905": 1}


def test_combinations_count_whole_lists(recs):
    got = [(r.combo, r.n) for r in genres.genre_combinations(recs).orderBy("rank").collect()]
    assert got == [("动作+科幻", 2), ("剧情+动作+科幻", 1), ("喜剧+喜剧", 1)]


def test_cooccurrence_cells(recs):
    got = {(r.genre_a, r.genre_b): r.n for r in genres.genre_cooccurrence(recs).collect()}
    assert got == {
        ("动作", "科幻"): 3, ("科幻", "动作"): 3, ("剧情", "动作"): 1, ("动作", "剧情"): 1,
        ("剧情", "科幻"): 1, ("科幻", "剧情"): 1, ("喜剧", "喜剧"): 2,
    }


def test_matrix_is_zero_filled(recs):
    cells = genres.genre_matrix(recs).collect()
    assert len(cells) == 25
    assert all(r.n == 0 for r in cells if "爱情" in (r.genre_a, r.genre_b))
    assert sum(r.n for r in cells) == 12


def test_rating_stats_ignore_absent_and_empty(recs):
    (row,) = ratings.rating_stats(recs).collect()
    assert (row.n, round(row.mean, 6), row.max, row.min) == (4, 6.425, 9.1, 0.0)


def test_top_movies_by_genre_sorts_unrated_as_zero(recs):
    got = [r.title for r in ratings.top_movies_by_genre(recs, "科幻").orderBy("rank").collect()]
    assert got == ["甲", "乙", "丁"]


def test_preview_shows_absent_as_na(recs):
    got = [(r.title, r.rating) for r in ratings.preview_movies(recs).orderBy("rank").collect()]
    assert got == [("甲", "9.1"), ("乙", "9.1"), ("丙", ""), ("丁", "N/A"), ("戊", "0")]


def test_empty_input(spark):
    empty = records(spark, [])
    assert catalog.movie_count(empty).collect()[0].movies_count == 0
    assert genres.genre_distribution(empty).count() == 0
    assert ratings.rating_stats(empty).count() == 0


def test_rating_means_do_not_depend_on_partitioning(spark, tables_dir):
    from cinecat.sources.tables import read_table

    raw = read_table(spark, tables_dir, "movie_records")
    a = {r.genre: r.mean for r in ratings.rating_stats_by_genre(raw).collect()}
    b = {r.genre: r.mean for r in ratings.rating_stats_by_genre(raw.repartition(13)).collect()}
    assert a == b


def test_mean_falls_back_for_ratings_too_long_for_decimals(spark):
    rows = [dict(seq=1, title="a", rating="1" * 30), dict(seq=2, title="b", rating="1")]
    (row,) = ratings.rating_stats(records(spark, rows)).collect()
    assert row.n == 2 and abs(row.mean - (float("1" * 30) + 1) / 2) <= 1e-6 * row.mean
