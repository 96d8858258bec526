"""The unified film catalog and the pages' history against plain Python."""

from __future__ import annotations

import os
import random

import pytest

from builders import records
from cinecat.plans import movie_jobs
from compare import rows_of
from conftest import data_root

FIELDS = ["url", "title", "year", "english_title", "genres", "release_date", "rating", "directors", "actors", "countries", "duration",
          "summary", "sources", "pages"]


def latest(rows):
    """Each page's latest admitted record, from rows that are already clean."""
    best = {}
    for r in rows:
        key = r["crawl_time"], r["snapshot"], r["seq"]
        if r.get("title") not in (None, "", "未知电影") and (r["url"] not in best or key > best[r["url"]][0]):
            best[r["url"]] = key, r
    return [r for _, r in best.values()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_both_agree_with_the_catalog_of_latest_versions(spark, folder):
    tables = os.path.join(data_root(), folder)
    catalog = movie_jobs.upsert_movie_catalog(spark, tables).cache()
    assert movie_jobs.unify_film_catalog(spark, tables).selectExpr("sum(pages)").head()[0] == catalog.count()
    current = movie_jobs.film_page_history(spark, tables).filter("valid_to is null").select("url", "title", "genres", "rating")
    assert rows_of(current.collect()) == rows_of(catalog.select("url", "title", "genres", "rating").collect())
