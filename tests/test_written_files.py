"""Files the jobs write: one JSON document each, UTF-8 with non-ASCII text unescaped."""

import glob
import json
import os
import tempfile

from cinecat.plans import movie_jobs


def _only_part(folder):
    parts = [p for p in glob.glob(os.path.join(folder, "part-*")) if os.path.getsize(p) > 0]
    assert len(parts) == 1
    with open(parts[0], encoding="utf-8") as fh:
        return fh.read()


def test_genre_statistics_file_is_one_object_in_position_order(spark, tables_dir):
    out = tempfile.mkdtemp(prefix="cinecat-stats-")
    rows = movie_jobs.write_genre_stats(spark, tables_dir, out_dir=out).orderBy("pos").collect()
    text = _only_part(f"{out}/genre_statistics.json")
    assert "\\u" not in text and "剧情" in text
    written = json.loads(text)
    assert list(written.items()) == [(r.genre, r.n) for r in rows]


def test_genre_report_is_one_json_document(spark, tables_dir):
    out = tempfile.mkdtemp(prefix="cinecat-report-")
    (row,) = movie_jobs.genre_report(spark, tables_dir, out_dir=out).collect()
    text = _only_part(f"{out}/genre_report")
    doc = json.loads(text)
    assert doc["movies_count"] == row.movies_count
    assert doc["genres_found"] == sorted(doc["genres_found"])
    assert len(doc["genre_combinations"]) == 20
    assert "\\u5267" not in text
