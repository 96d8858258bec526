"""Learnt filters on held-out rows, nearest neighbours against brute force, and odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from cinecat.llm import neighbours, personal_data, quality, toxicity, urls

WORDS = [a + b + c for a in "bdgklmn" for b in "aeiou" for c in "rst"]


def prose(rng, n=120):
    return " ".join(rng.choices(WORDS, k=n))


def test_toxic_words_are_learnt(spark):
    rng = random.Random(0)
    # Made-up words stand for insults.
    rows = [(i, prose(rng) + (f" {rng.choice(['zorx', 'quaxx'])} {prose(rng)}" if i % 5 == 0 else ""), "en" if i % 2 else None)
            for i in range(600)]
    docs = spark.createDataFrame([*rows, (None, None, "en"), (900, "", None), (0, rows[0][1], "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)], "doc_id long, label int")
    model = toxicity.fit(docs, labels)
    scored = toxicity.score_toxicity(docs, model).collect()
    assert len(scored) == docs.count() and all(0 <= r.score <= 1 for r in scored)
    held = [r for r in scored if r.doc_id is not None and 400 <= r.doc_id < 600]
    assert np.mean([r.toxic == (r.doc_id % 5 == 0) for r in held]) > 0.97
    kept = toxicity.drop_toxic(docs, model)
    assert kept.columns == docs.columns and kept.count() == sum(not r.toxic for r in scored)
    blank = toxicity.fit(docs, labels.limit(0))
    assert toxicity.drop_toxic(docs, blank).count() == docs.count()


def test_text_counts():
    assert quality.text_counts("") == (0,) * 7
    counts = dict(zip(quality.COUNTS, quality.text_counts("a b c d\nx# Ü!\n\na b c\nx# Ü!\n \n"), strict=True))
    assert counts == {"n_words": 11, "word_chars": 15, "n_symbols": 2, "n_dup_lines": 1, "n_repeat_words": 6, "n_upper": 0,
                      "n_exclaimed": 2}


def test_repeated_words_equal_brute_force():
    rng = random.Random(3)
    for _ in range(300):
        words = [w.encode() for w in rng.choices("abcd", k=rng.randint(0, 25))]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        covered = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        assert quality.repeated_words(words) == len(covered)


def test_forest_finds_unusual_documents(spark):
    rng = random.Random(1)
    rows = [(i, prose(rng).replace(" ", "### " if i % 10 == 0 else " ")) for i in range(800)]
    docs = spark.createDataFrame([*rows, (900, None), (901, ""), (None, prose(rng))], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 10 > 0)) for i in range(400)], "doc_id long, label int")
    got = quality.judge_quality(docs, labels).collect()
    verdicts = {r.doc_id: r.kept for r in got}
    assert len(got) == 803 and not verdicts[900] and not verdicts[901] and verdicts[None]
    assert np.mean([verdicts[i] == (i % 10 > 0) for i in range(400, 800)]) > 0.97
    assert quality.judge_quality(docs.limit(0), labels).count() == 0


def test_nearest_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(1500, 8))
    vectors[700:900] = vectors[0]  # equal vectors tie
    odd = [(0, vectors[0].tolist()), (None, [1.0] * 8), (2000, None), (2020, [0.0] * 8), (2040, [float("nan")] * 8), (2060, [None] * 8), (2080, [1.0])]
    rows = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(vectors)), *odd], "vec_id long, embedding array<double>")
    got = neighbours.nearest(rows, F.col("vec_id") % 20 == 0, 10).orderBy("query_id", "rank").collect()
    assert [r["rank"] for r in got] == list(range(1, 11)) * 75
    hits = 0
    for query in range(0, 1500, 20):
        scores = (vectors * vectors[query]).sum(1)
        order = [i for i in np.lexsort((np.arange(1500), -scores)).tolist() if i != query][:10]
        mine = [r for r in got if r.query_id == query]
        hits += len({r.vec_id for r in mine} & set(order))
        assert all(abs(r.score - scores[r.vec_id]) < 1e-12 for r in mine)
        if query == 0:
            assert [r.vec_id for r in mine] == order
    assert hits >= 0.9 * 750
    few = neighbours.nearest(rows.filter("vec_id < 3"), F.col("vec_id") == 0, 10).collect()
    assert {r.vec_id for r in few} == {1, 2}
    assert neighbours.nearest(rows.limit(0), F.col("vec_id") == 0).count() == 0


def test_ties_go_to_smaller_ids(spark, monkeypatch):
    # Vectors of few different products, with every cell searched.
    fit = neighbours.fit
    monkeypatch.setattr(neighbours, "fit", lambda sample, k: fit(sample, k, recall=1.0))
    vectors = np.array([[1.0] * 10 + [i >> b & 1 for b in range(10)] for i in np.random.default_rng(6).permutation(1024)], float)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {}
    for r in neighbours.nearest(rows, F.col("vec_id") % 20 == 0, 10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    for query, mine in got.items():
        scores = vectors @ vectors[query]
        assert mine == [i for i in np.lexsort((np.arange(1024), -scores)).tolist() if i != query][:10]
    assert len(got) == 52


def test_urls_follow_rules_and_models(spark):
    rng = random.Random(5)
    rows = [(i, f"http://{rng.choice(['good', 'fine'])}{rng.randint(0, 99)}.a.com/news/{i}" if i % 2 else
             f"http://{rng.choice(['spam', 'junk'])}{rng.randint(0, 99)}.b.com/win/{i}") for i in range(600)]
    other = [(1000 + i, u.replace(".com", ".org").replace(".a.", ".").replace(".b.", ".")) for i, u in rows[:200]]
    odd = [(3000, None), (3001, ""), (3002, "x"), (3003, "HTTP://N.B.COM/ok/?a://b.com/"), (3004, "a://xb.com"), (None, "a://b.com/")]
    rules = [urls.Rule("allow", "a.com", "/"), urls.Rule("block", "b.com", "/"), urls.Rule("allow", "b.com", "/ok")]
    pages = spark.createDataFrame([*rows, *other, *odd], "page_id long, url string")
    got = {r.page_id: r for r in urls.judge_urls(pages, rules).collect()}
    assert len(got) == 806 and all(got[i].verdict == ("allow" if i % 2 else "block") for i, _ in rows)
    assert np.mean([got[i].verdict == ("allow" if i % 2 else "block") for i, _ in other]) > 0.95
    assert (got[3003].host, got[3003].path, got[3003].rule, got[3003].verdict) == ("n.b.com", "/ok/", "b.com/ok", "allow")
    assert (got[3000].host, got[3000].path, got[3000].rule) == ("", "", None)
    assert (got[3004].host, got[3004].path, got[3004].rule) == ("xb.com", "", None)
    assert urls.judge_urls(pages.limit(0), rules).count() == 0


def test_url_scores_equal_exact_counts(spark):
    rng = random.Random(8)
    # Random paths, so that almost every context is new.
    rows = [("a://" + "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé-_/", k=300)), i % 3 - 1) for i in range(3000)]
    seen = [Counter(), Counter()]
    for url, label in rows:
        data = b"\x02" * 5 + url.encode() + b"\x03"
        for at in range(5, len(data)) if label >= 0 else ():
            for order in range(6):
                seen[label].update([(data[at - order:at], None), (data[at - order:at], data[at])])
    got = {r.url: r.score for r in urls.score_urls(spark.createDataFrame(rows, "url string, taught int")).collect()}
    for url, _ in rows[:60]:
        data, total = b"\x02" * 5 + url.encode() + b"\x03", 0.0
        for at in range(5, len(data)):
            for counts, sign in zip(seen, (-1, 1), strict=True):
                chance = 1 / 256
                for order in range(6):
                    context = data[at - order:at]
                    chance = (counts[context, data[at]] + urls.PRIOR * chance) / (counts[context, None] + urls.PRIOR)
                total += sign * np.log(chance)
        assert abs(got[url] - total / (len(data) - 5)) < 1e-9


def test_patterns_equal_plain_expressions():
    rng = random.Random(6)
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    address = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    for _ in range(20_000):
        text = "".join(rng.choices("a1.@+-% ()é\n9", k=25))
        spans = personal_data.pattern_spans(text)
        assert [s[1:] for s in spans if s[0] == 0] == [m.span() for m in email.finditer(text)]
        assert [s[1:] for s in spans if s[0] == 1] == [m.span() for m in address.finditer(text) if all(int(p) < 256 for p in m[0].split("."))]
    long = "1" * 200_000 + "a" * 200_000 + "@"
    assert personal_data.pattern_spans(long) == []


def test_missed_mentions_are_added(spark):
    rng = random.Random(7)

    def card():  # made up, with a valid check digit
        body = "4" + "".join(rng.choices("0123456789", k=14))
        return next(body + d for d in "0123456789" if personal_data.luhn(body + d))

    # Made-up numbers and addresses; a card number right before other digits hides from its pattern.
    rows = [(i, f"{prose(rng, 9)} {card()} {prose(rng, 9)} +1 (555) 555-{rng.randint(1000, 9999)} {prose(rng, 3)} in {i} days") for i in range(200)]
    number = card()
    rows += [(500, f"pay {number} now, {number} 62.1.2.3 again"), (501, prose(rng)), (502, None), (503, ""), (None, "a@b.c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: [(s.kind, rows[200][1][s.start:s.end], s.added) for s in r.spans] for r in personal_data.find_personal_data(docs).collect()}
    assert len(got) == 205 and got[501] == got[502] == got[503] == []
    assert ("card", number, True) in got[500] and ("card", number, False) in got[500] and ("ip", "62.1.2.3", False) in got[500]
    assert all(not added for i in range(200) for _, _, added in got[i])
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0


def test_toxic_documents_go_whatever_their_columns_are_called(spark):
    # Made-up texts; the columns have names that the operator uses itself.
    rows = [(i, "vile awful slur " * 5 if i % 4 == 0 else "calm kind words " * 5, "en", float(i), "x", i) for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, document string, label int")
    model = toxicity.fit(docs, docs.select("doc_id", (docs.doc_id % 4 == 0).cast("int").alias("label")))
    kept = toxicity.drop_toxic(docs, model)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [r for r in rows if r[0] % 4]


def test_learning_stops_at_the_asked_number_of_documents(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"word{i}") for i in range(3_000)], "doc_id long, text string")
    known = toxicity._known(docs.selectExpr("doc_id", "0 as label"))
    chosen = toxicity._labelled_words(docs, known, 500)
    assert chosen.count() == chosen.select("doc_id").distinct().count() == 500
    assert toxicity._labelled_words(docs, known, 5_000).count() == 3_000
