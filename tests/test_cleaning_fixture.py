"""Cleaning, default titles and admission on records with padded, blank and missing values."""

from builders import records
from cinecat.operators import genres, records as R
from cinecat.operators.reports import catalog_summary

ROWS = [
    dict(seq=1, title="　甲\n", genres=[" 科幻 ", "", " ", None, "动作"]),
    dict(seq=2, title=" ", genres=["恐怖"]),
    dict(seq=3, title="未知电影", genres=[]),
    dict(seq=4, title=None, genres=None),
    dict(seq=5, title="甲", genres=["科幻", "科幻"]),
]


def test_clean_strips_and_drops_blank_items(spark):
    got = {r.seq: (r.title, r.genres) for r in R.clean_movies(records(spark, ROWS)).collect()}
    assert got == {
        1: ("甲", ["科幻", "动作"]), 2: ("", ["恐怖"]), 3: ("未知电影", []), 4: (None, None), 5: ("甲", ["科幻", "科幻"])
    }


def test_cleaning_is_idempotent(spark):
    once = R.clean_movies(records(spark, ROWS))
    twice = R.clean_movies(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_default_title_and_admission(spark):
    recs = records(spark, ROWS)
    titles = {r.seq: r.title for r in R.default_title(recs).collect()}
    assert titles == {1: "甲", 2: "未知电影", 3: "未知电影", 4: "未知电影", 5: "甲"}
    assert sorted(r.seq for r in R.admit_movies(recs).collect()) == [1, 5]
    reasons = {r.seq: r.reason for r in R.rejected_records(recs).collect()}
    assert reasons == {2: "blank_title", 3: "placeholder_title", 4: "missing_title"}


def test_coverage_keeps_genres_of_rejected_records_at_zero(spark):
    got = {r.genre: r.n for r in genres.genre_coverage(records(spark, ROWS)).collect()}
    assert got == {"科幻": 2, "动作": 1, "恐怖": 0}


def test_cap_keeps_first_admitted_per_snapshot(spark):
    assert sorted(r.seq for r in R.cap_movies(records(spark, ROWS), 2).collect()) == [1, 5]
    assert sorted(r.seq for r in R.cap_movies(records(spark, ROWS), 1).collect()) == [1]


def test_every_python_white_space_character_is_stripped(spark):
    ws = "".join(c for c in map(chr, range(0x110000)) if c.isspace())
    recs = records(spark, [dict(seq=1, title=ws + "x" + ws, genres=[ws, ws + "y" + ws])])
    (row,) = R.clean_movies(recs).collect()
    assert (row.title, row.genres) == ("x", ["y"])


def test_summary_has_no_row_for_empty_input(spark):
    assert catalog_summary(records(spark, [])).count() == 0


def test_snapshot_writer_names_by_admitted_count(spark, tables_dir):
    import datetime as dt
    import tempfile

    from cinecat.plans import movie_jobs

    out = tempfile.mkdtemp(prefix="cinecat-snap-")
    (row,) = movie_jobs.write_snapshot(spark, tables_dir, ts=dt.datetime(2024, 5, 6, 7, 8, 9), out_dir=out).collect()
    admitted = movie_jobs.admit_movies(spark, tables_dir).count()
    assert row.records == admitted
    assert row.name == f"movies_{admitted}_items_20240506_070809.json"


def test_quarantine_and_admitted_partition_all_records(spark, tables_dir):
    import tempfile

    from cinecat.plans import movie_jobs

    out = tempfile.mkdtemp(prefix="cinecat-adm-")
    quarantine = movie_jobs.rejected_records(spark, tables_dir, out_dir=out).count()
    admitted = spark.read.parquet(f"{out}/outcome=admitted").count()
    assert quarantine + admitted == movie_jobs.movie_count(spark, tables_dir).collect()[0].movies_count
