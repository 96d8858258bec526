"""Shifts in field coverage: planted markup changes are dated, steady fields stay whole."""

from __future__ import annotations

import math
import random

import numpy as np

from builders import records
from cinecat.operators import drift


def brute_force(counts: list[tuple[int, int]], min_score: float) -> list[tuple[int, int]]:
    """Stretches of (records, filled) days, scored one cut at a time."""
    def fit(part):
        n, k = sum(r for r, _ in part), sum(f for _, f in part)
        return sum(x * math.log(x / n) for x in (k, n - k) if x)

    def cut(start, end):
        scores = [(2 * (fit(counts[start:c]) + fit(counts[c:end]) - fit(counts[start:end])), c) for c in range(start + 1, end)]
        best = max((s for s, _ in scores), default=-1)
        if best < min_score:
            return [(start, end)]
        at = next(c for s, c in scores if s > best - 1e-6)
        return cut(start, at) + cut(at, end)

    return cut(0, len(counts))


def test_cuts_equal_brute_force():
    rng = random.Random(8)
    for _ in range(150):
        rates = [rng.choice([0, 0.2, 0.9, 1]) for _ in range(4)]
        counts = [(n, sum(rng.random() < rates[i // 8] for _ in range(n))) for i in range(rng.randrange(1, 32)) for n in [rng.randrange(1, 12)]]
        days = np.array(counts)
        assert list(drift.stretches(days[:, 0], days[:, 1], 6.0)) == brute_force(counts, 6.0)


def test_a_broken_selector_is_dated(spark):
    rows = []
    for day in range(1, 29):
        for i in range(12):
            broken = 10 <= day < 20
            rows.append({"seq": day * 100 + i, "crawl_time": f"2024-01-{day:02} 08:00:00", "source": "maoyan", "title": "甲",
                         "rating": " " if broken else "8.1", "genres": [" "] if broken and i else ["剧情"]})
    log = records(spark, rows + rows[:40])
    got = {}
    for r in drift.extraction_drift(log).collect():
        got.setdefault(r.field, []).append((r.first_day[-2:], r.last_day[-2:], r.records, r.filled))
    assert sorted(got["rating"]) == [("01", "09", 108, 108), ("10", "19", 120, 0), ("20", "28", 108, 108)]
    assert sorted(got["genres"]) == [("01", "09", 108, 108), ("10", "19", 120, 10), ("20", "28", 108, 108)]
    assert got["title"] == [("01", "28", 336, 336)] and got["summary"] == [("01", "28", 336, 0)]


def test_no_records_no_stretches(spark):
    assert drift.extraction_drift(records(spark, [])).count() == 0
