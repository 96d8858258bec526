"""Phrase mining against counting every phrase of every piece."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from cinecat.llm import phrases

random.seed(6)


def brute_force(rows: list[tuple], max_words: int, min_count: int, covered: int, top: int) -> list[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i:i + m]) for m in range(1, max_words + 1) for i in range(len(words) - m + 1))
    out = []
    for lang, f in counts.items():
        found = [p for p, a in f.items() if len(p) > 1 and a >= min_count]
        hidden = {p[i:i + m] for p in found for m in range(2, len(p)) for i in range(len(p) - m + 1) if 100 * f[p] >= covered * f[p[i:i + m]]}
        scored = []
        for p in set(found) - hidden:
            score, k = min((10**6 * f[p] ** 2 // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, totals[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top])]
    return sorted(out)


def made_up_text(words: list[str], n: int) -> str:
    return "".join(random.choice(words) + random.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n"]) for _ in range(n))


WORDS = ["the", "The", "of", "new", "york", "city", "é", "É", "x y", "　", "中文", "\x1c", "-", "a'b"]
ROWS = [
    *((random.choice(["en", "fr", None, "und"]), made_up_text(WORDS, 60)) for _ in range(120)),
    ("en", None), ("en", ""), (None, " . , "), ("xx", "rare words only"), ("en", "same line " * 30), ("en", "same line " * 30),
    ("long", made_up_text(WORDS[:6], 50_000)), ("long", "unspaced" * 20_000),
]


@pytest.mark.parametrize(("max_words", "covered", "top", "block"), [(3, 50, 2_000, 10**6), (4, 80, 25, 500), (2, 50, 7, 500)])
def test_phrases_equal_brute_force(spark, monkeypatch, max_words, covered, top, block):
    monkeypatch.setattr(phrases, "BLOCK_WORDS", block)
    docs = spark.createDataFrame([(lang, text, 1) for lang, text in ROWS], "lang string, text string, n int").repartition(3)
    got = phrases.collocations(docs, max_words, 10, covered, top)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == brute_force(ROWS, max_words, 10, covered, top)


def test_an_empty_table_has_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_dense_and_sparse_tiles_count_alike():
    rng = np.random.default_rng(1)
    left, right = (np.minimum(rng.geometric(0.004, 400_000) - 1, 10**6) * rng.choice([1, 1, 1, 5_000], 400_000) for _ in range(2))
    got = phrases.count_pairs(left, right)
    assert dict(zip(zip(got[0].tolist(), got[1].tolist()), got[2].tolist())) == Counter(zip(left.tolist(), right.tolist()))
    assert len(got[0]) == len(set(zip(got[0].tolist(), got[1].tolist())))
