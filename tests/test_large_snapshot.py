"""A snapshot file read in many blocks, against the same text parsed as a whole. The records
are made up for the tests, and some files are deliberately broken."""

import datetime as dt
import json

import pytest

from builders import files
from cinecat.sources.large_snapshot import read_large_snapshot
from cinecat.sources.snapshots import read_movies


@pytest.fixture
def small_blocks(spark):
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, "700")
    yield
    spark.conf.set(name, before)


RECORDS = [{"title": f"片{i} ]}}\"[{{ \\", "genres": ["剧情"] * (i % 3), "summary": "長,\n" * (i % 40 * 5), "url": f"u{i}"} for i in range(120)]


@pytest.mark.parametrize("indent", [2, 0, None])
def test_blocks_give_the_records_of_the_whole_text(spark, tmp_path, small_blocks, indent):
    text = json.dumps(RECORDS, ensure_ascii=False, indent=indent) + "\n\n"
    path = tmp_path / "movies.json"
    path.write_text(text, encoding="utf-8")
    assert spark.read.text(str(path)).rdd.getNumPartitions() > 10
    whole = files(spark, [("/p", "movies.json", 1, dt.datetime(2024, 1, 1), text)])
    assert read_large_snapshot(spark, str(path)).orderBy("seq").collect() == read_movies(whole, "/p").orderBy("seq").collect()


@pytest.mark.parametrize(("text", "count"), [
    ("[]", 0), ("\n[\n]\n", 0), ('[{"title":"a"}\n,\n{"title":"b"}, {"title":"c"}\n]', 3), ('[\n{"title":"a"}\n{"title":"b"}\n]', None),
    ('[\n{"title":"a"},\n]', None), ('[\n,{"title":"a"}\n]', None), ('[\n{"title":"a"}\n]\n[\n{"title":"b"}\n]', None), ("", None),
    ('[\n{"title":"a"},\n,\n{"title":"b"}\n]', None), ('[\n{"title":"a"},\n{"genres":["b"]', None), ('[\n{"title":"a"}\n]\nend', None), ('{\n"title":"a"\n}', None)])
def test_only_one_whole_array_is_read(spark, tmp_path, text, count):
    path = tmp_path / "movies.json"
    path.write_text(text)
    if count is None:
        with pytest.raises(ValueError):
            read_large_snapshot(spark, str(path))
    else:
        assert read_large_snapshot(spark, str(path)).count() == count
