"""Physical plans have the shape large inputs need: no Python in analytics, hash
aggregates for hot keys, partial per-group limits, and filters and pruning at the scan."""

import pytest

from cinecat.operators import catalog, fetch, genres, links, ratings
from cinecat.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def recs(spark, tables_dir):
    return read_table(spark, tables_dir, "movie_records")


@pytest.mark.parametrize(
    "build",
    [
        lambda r: genres.genre_occurrence_counts(r),
        lambda r: genres.genre_cooccurrence(r),
        lambda r: genres.combination_counts(r),
        lambda r: ratings.rating_stats_by_genre(r),
        lambda r: ratings.top_movies_per_genre(r),
        lambda r: catalog.field_coverage_by_source(r),
    ],
)
def test_analytics_run_without_python_stages(recs, build):
    text = plan(build(recs))
    assert not any(node in text for node in PYTHON_NODES)


def test_genre_counts_use_hash_aggregation(recs):
    text = plan(genres.genre_occurrence_counts(recs))
    assert "HashAggregate" in text
    # Only the final step over one row per (genre, snapshot) may be sort-based.
    assert text.count("SortAggregate") <= 2


def test_per_genre_top_k_limits_before_the_shuffle(recs):
    text = plan(ratings.top_movies_per_genre(recs))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_latest_fetch_is_hash_aggregated(spark, tables_dir):
    text = plan(fetch.latest_page_per_url(read_table(spark, tables_dir, "fetched_pages")))
    assert "SortAggregate" not in text


def test_genre_search_reads_only_its_columns(recs):
    text = plan(ratings.filter_by_genre(recs, "科幻"))
    read_schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert "summary" not in read_schema and "actors" not in read_schema
    assert "genres" in read_schema


def test_fetch_log_filter_pushed_down_and_seeds_broadcast(spark, tables_dir):
    df = links.list_pages(read_table(spark, tables_dir, "fetched_pages"), read_table(spark, tables_dir, "list_feeds"))
    text = plan(df)
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,200), IsNotNull(html)" in text
    assert "BroadcastHashJoin" in text


def test_crawl_joins_only_detail_pages_with_the_frontier(spark, tables_dir):
    from cinecat.plans.crawl_jobs import crawl_records

    pages = read_table(spark, tables_dir, "fetched_pages")
    feeds = read_table(spark, tables_dir, "list_feeds")
    frontier = links.new_links(pages, feeds)
    text = plan(crawl_records(pages, feeds, frontier))
    # The page side is filtered by the detail-URL patterns before any join.
    assert "films\\.my\\.test/films/[0-9]+$" in text
    assert "LeftSemi" in text


def test_broadcast_only_below_the_checked_size(spark):
    from cinecat.functions.order import broadcast_if_small

    def hinted(df):
        return "ResolvedHint" in df._jdf.queryExecution().analyzed().toString()

    assert hinted(broadcast_if_small(spark.range(10), 50))
    assert not hinted(broadcast_if_small(spark.range(100), 50))
