"""Each job with reference SQL returns the same rows as that SQL run on DuckDB."""

import os

import pytest

from cinecat.plans import movie_jobs, page_jobs, snapshot_jobs, stream_jobs
from cinecat.reference_sql import reference_queries
from conftest import data_root
from compare import duckdb_rows, rows_of

TABLES = ["movie_records", "fetched_pages", "list_feeds", "snapshot_files", "seen_urls"]
QUERIES = reference_queries()


def job(name):
    for module in (movie_jobs, page_jobs, snapshot_jobs, stream_jobs):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, name, folder):
    tables_dir = os.path.join(data_root(), folder)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {folder} tables")
    df = job(name)(spark, tables_dir)
    cols, expected = duckdb_rows(QUERIES[name], tables_dir, TABLES)
    assert df.columns == cols
    got = rows_of(df.collect())
    assert len(got) == len(expected)
    assert got == expected
