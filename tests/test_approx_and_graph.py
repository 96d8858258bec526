"""Approximate aggregates stay within their error bounds of the exact answers, and genre
components equal a brute-force union-find."""

import pytest

from cinecat.operators import approx, genres
from cinecat.operators.graph import genre_components
from cinecat.operators.ratings import rating_stats_by_genre
from cinecat.sources.tables import read_table


@pytest.fixture(scope="module")
def recs(spark, tables_dir):
    return read_table(spark, tables_dir, "movie_records")


def test_distinct_urls_within_five_percent(recs):
    rows = recs.selectExpr("coalesce(source, 'unknown') AS s", "url").distinct().groupBy("s").count().collect()
    exact = {r.s: r["count"] for r in rows}
    est = {r.source: r.urls_est for r in approx.approx_distinct_urls_by_source(recs).collect()}
    assert set(est) == set(exact)
    for s, n in exact.items():
        assert est[s] >= 1 and abs(est[s] - n) <= 0.05 * n


def test_frequent_genres_bounds(recs):
    dist = {r.genre: r.n for r in genres.genre_distribution(recs).collect()}
    total = sum(dist.values())
    est = {r.genre: r.n_est for r in approx.approx_top_genres(recs).collect()}
    for g, n in dist.items():
        if n >= 0.01 * total:
            assert g in est
        if n < 0.005 * total:
            assert g not in est
    for g, e in est.items():
        assert abs(e - dist[g]) <= 0.001 * total


def test_frequent_genres_with_few_counters_still_bounded(recs):
    # Few counters force the summary to prune, exercising the error bound itself.
    dist = {r.genre: r.n for r in genres.genre_distribution(recs).collect()}
    total = sum(dist.values())
    est = {r.genre: r.n_est for r in approx.approx_top_genres(recs, counters=20, support=0.05, margin=0.02).collect()}
    for g, e in est.items():
        assert dist[g] - total / 21 - 1e-9 <= e <= dist[g]


def test_quantiles_are_observed_ratings_near_the_rank(spark, recs):
    from cinecat.operators.ratings import rated_movies
    from pyspark.sql import functions as F

    per_genre = (
        recs.select("snapshot", "seq", "genres", "rating").distinct()
        .join(rated_movies(recs).select("snapshot", "seq", "rating_value"), ["snapshot", "seq"])
        .select("rating_value", F.explode(F.array_distinct(F.filter("genres", lambda x: x.isNotNull()))).alias("genre"))
        .groupBy("genre").agg(F.sort_array(F.collect_list("rating_value")).alias("v"))
    )
    values = {r.genre: r.v for r in per_genre.collect()}
    got = approx.approx_rating_quantiles_by_genre(recs).collect()
    counts = {r.genre: r.n for r in rating_stats_by_genre(recs).collect()}
    assert {r.genre for r in got} == set(counts)
    for r in got:
        v = values[r.genre]
        assert r.n == len(v)
        for q, x in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, y in enumerate(v) if y == x]
            assert ranks and min(abs(k - q * len(v)) for k in ranks) <= 0.01 * len(v) + 1


def test_components_equal_union_find(recs):
    lists = [
        [g for g in r.genres if g is not None]
        for r in recs.select("snapshot", "seq", "genres").distinct().collect()
        if r.genres is not None
    ]
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for items in lists:
        for g in items:
            parent.setdefault(g, g)
        for g in items[1:]:
            a, b = find(items[0]), find(g)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = {}
    for g in parent:
        members.setdefault(find(g), []).append(g)
    expected = {g: (min(m), len(m)) for m in members.values() for g in m}
    got = {r.genre: (r.component, r.size) for r in genre_components(recs).collect()}
    assert got == expected
