"""Small tables built inside tests."""

from __future__ import annotations

from cinecat.schema import FETCHED_PAGES_SCHEMA, LIST_FEEDS_SCHEMA, MOVIE_RECORDS_SCHEMA, SNAPSHOT_FILES_SCHEMA

RECORD_KEYS = [f.name for f in MOVIE_RECORDS_SCHEMA.fields]


def records(spark, rows: list[dict], snapshot: str = "movies_8_items_20240201_000000.json"):
    """movie_records rows from dicts; missing keys are NULL."""
    full = []
    for r in rows:
        d = {"snapshot": snapshot, "url": f"http://x.test/{r.get('seq')}", "crawl_time": "2024-01-01 00:00:00"}
        d.update(r)
        full.append(tuple(d.get(k) for k in RECORD_KEYS))
    return spark.createDataFrame(full, MOVIE_RECORDS_SCHEMA)


def pages(spark, rows: list[tuple]):
    """fetched_pages rows as (page_id, url, html) or (page_id, url, html, status, fetched_at)."""
    import datetime as dt

    full = []
    for r in rows:
        page_id, url, html = r[:3]
        status = r[3] if len(r) > 3 else 200
        at = r[4] if len(r) > 4 else dt.datetime(2026, 1, 1) + dt.timedelta(minutes=page_id)
        full.append((page_id, url, at, status, html))
    return spark.createDataFrame(full, FETCHED_PAGES_SCHEMA)


def feeds(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, LIST_FEEDS_SCHEMA)


def files(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, SNAPSHOT_FILES_SCHEMA)
