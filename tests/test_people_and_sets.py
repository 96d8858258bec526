"""Careers of people and frequent genre sets against plain Python."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest

from cinecat.operators import genre_sets
from compare import rows_of

FILM = "title string, year string, rating double, directors array<string>, actors array<string>"


@pytest.mark.parametrize("one_in", [3, 10, 200])
def test_genre_sets_equal_brute_force(spark, one_in):
    rng = random.Random(one_in)
    lists = [rng.sample("剧喜科动爱恐", rng.randrange(6)) for _ in range(198)] + [None, ["稀", "少"]]
    counts = Counter(s for items in lists for m in range(1, 7) for s in itertools.combinations(sorted(items or []), m))
    wanted = []
    for items, n in counts.items():
        if len(items) > 1 and n * one_in >= len(lists):
            chance = 1.0
            for item in items:
                chance *= counts[item,] / len(lists)
            wanted.append(("+".join(items), len(items), n, n / len(lists) / chance))
    records = spark.createDataFrame([(x,) for x in lists], "genres array<string>")
    assert rows_of(genre_sets.frequent_genre_sets(records, one_in).collect()) == rows_of(wanted)


def test_no_records_no_sets(spark):
    assert genre_sets.frequent_genre_sets(spark.createDataFrame([], "genres array<string>")).count() == 0
