"""Scores of the film network against a dense solution of the same equations."""

from __future__ import annotations

import random

import numpy as np
import pytest

from cinecat.operators.people import central_people

FILM = "url string, directors array<string>, actors array<string>"


def solved(casts):
    """Films and score of each person, by solving the equations as one matrix."""
    names = sorted({p for cast in casts for p in cast})
    member = np.array([[p in cast for p in names] for cast in casts], float)
    weight = member.T @ member
    films = np.diag(weight).copy()
    np.fill_diagonal(weight, 0)
    total, n = weight.sum(0), len(names)
    moves = np.where(total > 0, weight / np.where(total > 0, total, 1), 1 / n)
    return {p: (int(f), s) for p, f, s in zip(names, films, np.linalg.solve(np.eye(n) - 0.85 * moves, np.full(n, 0.15 / n)), strict=True)}


@pytest.mark.parametrize("people", [4, 60])
def test_scores_equal_a_dense_solution(spark, people):
    rng = random.Random(people)
    # Person 0 is in a third of all films; pairs far from the rest form islands.
    rows = [(f"u{i}", [f"p{rng.randrange(people)}"] if i % 4 else None,
             [f"p{rng.randrange(people)}" for _ in range(rng.randrange(5))] + (["p0"] if i % 3 == 0 else [])) for i in range(90)]
    rows += [("a", ["x"], ["y", "x"]), ("b", ["alone"], []), ("c", ["alone"], ["alone"]), ("d", None, None), ("e", [], ["X"])]
    wanted = solved([c for c in ({*(d or []), *(a or [])} for _, d, a in rows) if c])
    got = {r.person: (r.films, r.score) for r in central_people(spark.createDataFrame(rows, FILM)).collect()}
    assert got.keys() == wanted.keys()
    assert all(got[p][0] == f and abs(got[p][1] / s - 1) < 1e-6 for p, (f, s) in wanted.items())
    assert abs(sum(s for _, s in got.values()) - 1) < 1e-6


def test_people_without_links_share_alike(spark):
    films = spark.createDataFrame([("a", ["x"], None), ("b", None, ["y"]), ("c", ["y"], ["y"])], FILM)
    assert sorted((r.person, r.films, round(r.score, 12)) for r in central_people(films).collect()) == [("x", 1, 0.5), ("y", 2, 0.5)]
    assert central_people(films.limit(0)).count() == 0


def test_films_are_told_apart_without_their_urls(spark):
    rows = [(None, ["a"], ["b"]), (None, ["b"], ["c"]), ("u", ["c"], ["d"]), ("u", None, ["a", "d", "e"])]
    wanted = solved([{*(d or []), *a} for _, d, a in rows])
    got = {r.person: r.score for r in central_people(spark.createDataFrame(rows, FILM)).collect()}
    assert got.keys() == wanted.keys() and all(abs(got[p] / s - 1) < 1e-6 for p, (_, s) in wanted.items())
