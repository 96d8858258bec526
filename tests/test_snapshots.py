"""Snapshot folder handling: strict and tolerant parsing, choosing the newest file, per-file
status. Snapshot bodies here are made up for the tests; one is deliberately truncated."""

import datetime as dt
import json

import pytest

from builders import files
from cinecat.sources import snapshots

A = {"title": "甲", "genres": ["科幻", "动作"], "rating": "9.1", "source": "maoyan", "url": "u1", "crawl_time": "t"}
B = {"title": "乙", "genres": ["动作", "科幻"], "rating": "9.1", "source": "mtime", "url": "u2", "crawl_time": "t"}
C = {"title": "丙", "genres": ["剧情"], "rating": None, "source": "maoyan", "url": "u3", "crawl_time": "t"}


def body(items):
    return json.dumps(items, ensure_ascii=False, indent=2)


@pytest.fixture(scope="module")
def folder(spark):
    t = dt.datetime
    rows = [
        ("/d/movies_1_items_20231231_000000.json", "movies_1_items_20231231_000000.json", 10, t(2023, 12, 31), body([A])[:-8]),
        ("/d/movies_2_items_20240101_000000.json", "movies_2_items_20240101_000000.json", 10, t(2024, 1, 1), body([A, B])),
        ("/d/movies_3_items_20240201_000000.json", "movies_3_items_20240201_000000.json", 10, t(2024, 2, 1), body([A, B, C])),
        ("/d/genre_statistics.json", "genre_statistics.json", 2, t(2024, 3, 1), "{}"),
        ("/d/notes.txt", "notes.txt", 3, t(2024, 3, 2), "abc"),
        ("/d/_SUCCESS", "_SUCCESS", 0, t(2024, 3, 3), ""),
    ]
    return files(spark, rows)


def test_list_by_suffix(folder):
    assert len(snapshots.list_snapshots(folder).collect()) == 4
    assert len(snapshots.list_snapshots(folder, "").collect()) == 6


def test_latest_picks_newest_snapshot_not_statistics(folder):
    rows = snapshots.latest_snapshot(folder).orderBy("seq").collect()
    assert [r.title for r in rows] == ["甲", "乙", "丙"]
    assert rows[2].rating is None and rows[0].name == "movies_3_items_20240201_000000.json"


def test_read_movies_strict_fails_on_truncated_file(folder):
    with pytest.raises(Exception):
        snapshots.read_movies(folder, "/d/movies_1_items_20231231_000000.json").collect()
    assert snapshots.read_movies(folder, "/d/movies_2_items_20240101_000000.json").count() == 2


def test_read_movies_rejects_wrong_types(spark):
    bad = files(spark, [("/p", "movies_1_items_20240101_000000.json", 1, dt.datetime(2024, 1, 1), '[{"title": 5}]')])
    with pytest.raises(Exception):
        snapshots.read_movies(bad, "/p").collect()
    not_objects = files(spark, [("/p", "movies_1_items_20240101_000000.json", 1, dt.datetime(2024, 1, 1), "[1, 2]")])
    with pytest.raises(Exception):
        snapshots.read_movies(not_objects, "/p").collect()


def test_status_carries_on_past_unreadable_files(folder):
    got = {r.path: (r.ok, r.records) for r in snapshots.snapshot_status(folder).collect()}
    assert got == {
        "/d/movies_1_items_20231231_000000.json": (False, None),
        "/d/movies_2_items_20240101_000000.json": (True, 2),
        "/d/movies_3_items_20240201_000000.json": (True, 3),
    }
    readable = snapshots.snapshot_candidates(folder).filter(snapshots.readable("body"))
    assert snapshots.parse_records(readable, strict=False, keep=("path",)).count() == 5


def test_ties_in_time_go_to_greater_name(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [("/a", "movies_1_items_20240101_000000.json", 1, t, body([A])),
            ("/b", "movies_2_items_20230101_000000.json", 1, t, body([B]))]
    got = snapshots.latest_snapshot(files(spark, rows)).collect()
    assert [r.title for r in got] == ["乙"]


@pytest.mark.parametrize(("text", "count"), [
    ('[{"title":"b"}]', 1), (' [ ] \n', 0), ('[{"title":"b"}] <html>', None), ('[{"title":"a"}][{"title":"b"}]', None),
    ('[{"title":"a"}],[{"title":"b"}]', None), ("[{'title':'e'}]", None), ('{"title":"a"}', None), ("", None), ("null", None),
    ('[{"title":"a"},]', None), ('[{"title":"a"}', None), ('[{"title":"a"}]]', None), ('[{"title":"a]["}]', 1)])
def test_only_one_whole_array_is_a_snapshot(spark, text, count):
    name = "movies_1_items_20240101_000000.json"
    one = files(spark, [("/p", name, 1, dt.datetime(2024, 1, 1), text)])
    (status,) = snapshots.snapshot_status(one).collect()
    assert (status.ok, status.records) == (count is not None, count)
    assert one.select(snapshots.element_count("body")).head()[0] == count
    if count is None:
        with pytest.raises(Exception):
            snapshots.latest_snapshot(one).collect()
