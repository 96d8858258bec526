"""The command-line entry finds jobs by name and passes parameters through."""

import pytest

from cinecat.__main__ import _value, find_job
from cinecat.plans import movie_jobs, stream_jobs


def test_find_job_by_name():
    assert find_job("top_genres") is movie_jobs.top_genres
    assert find_job("stream_movies") is stream_jobs.stream_movies
    with pytest.raises(SystemExit):
        find_job("read_table")


def test_parameter_values():
    assert _value("5") == 5 and _value("科幻") == "科幻"
