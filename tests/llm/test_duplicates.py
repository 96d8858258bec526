"""Line deduplication and SimHash groups against brute-force versions, and the source mix."""

from __future__ import annotations

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from cinecat.llm import lines, mixing, simhash

SCHEMA = "doc_id long, text string, source string, line string, first string"


def made(spark, texts, sources=("a",)):
    """Documents with extra columns named like the operators' own."""
    rows = [(i, t, sources[i % len(sources)], "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "no id here but some words", None, "x", "y")], SCHEMA)


def edited(rng, words):
    words = list(words)
    for _ in range(rng.randint(0, 2)):
        at, how = rng.randrange(len(words)), rng.random()
        if how < 0.4:
            words[at] = rng.choice("xyz")
        elif how < 0.7:
            words.insert(at, rng.choice("xyz"))
        else:
            del words[at]
    return words


def test_lines_equal_brute_force(spark):
    rng = random.Random(1)
    texts = ["\n".join(" ".join(rng.choices("abc", k=rng.choice([3, 5, 6, 10, 11, 12]))) for _ in range(4)) for _ in range(50)]
    base = rng.choices("abc", k=11)
    docs = made(spark, [*texts, *("  ".join(edited(rng, base)) for _ in range(40)), None, "", "  \n "])
    seen, wanted = [], {}
    for row in sorted(docs.collect(), key=lambda r: (r.doc_id is None, r.doc_id)):
        for number, line in enumerate((row.text or "").split("\n")):
            words = line.split()
            if words:
                wanted[row.doc_id, number] = not any(
                    words == w or min(len(words), len(w)) >= lines.EDIT_WORDS and lines.within_one_edit(words, w) for w in seen)
                seen.append(words)
    assert {(r.doc_id, r.line): r.kept for r in lines.repeated_lines(docs).collect()} == wanted


def test_documents_lose_repeated_lines_only(spark):
    passage = "one two three four five six"
    docs = made(spark, [f"{passage}\nfirst", f"second\n{passage}", passage, None, ""])
    kept = {r.doc_id: r.text for r in lines.drop_repeated_lines(docs).collect()}
    assert kept == {0: f"{passage}\nfirst", 1: "second", 3: None, 4: "", None: "no id here but some words"}
    assert lines.drop_repeated_lines(docs).columns == docs.columns
    assert lines.drop_repeated_lines(docs.limit(0)).count() == 0


def test_short_lines_are_judged_but_stay_in_texts(spark):
    unspaced = "這一行文字沒有空格但是足夠長所以重複出現時會被刪除"
    docs = made(spark, [f"Yes.\n{unspaced}", f"Yes.\nAll rights reserved.\n{unspaced}"])
    assert {(r.doc_id, r.line): (r.kept, r.short) for r in lines.repeated_lines(docs).collect() if r.doc_id is not None} == {
        (0, 0): (True, True), (0, 1): (True, False), (1, 0): (False, True), (1, 1): (True, True), (1, 2): (False, False)}
    assert [r.text for r in lines.drop_repeated_lines(docs).filter("doc_id = 1").collect()] == ["Yes.\nAll rights reserved."]


def test_a_text_of_very_many_repeated_lines(spark):
    text = "\n".join(["one two three four five six"] * 200_000 + ["the last line is another one"])
    assert [r.text for r in lines.drop_repeated_lines(made(spark, [text])).filter("doc_id = 0").collect()] == [
        "one two three four five six\nthe last line is another one"]


def test_documents_that_share_an_id_or_have_none_lose_their_own_lines_only(spark):
    shared = "one two three four five six"
    for doc_id in (None, 7, -(2**63), 2**63 - 1):
        texts = [f"own first line of document {i}\n{shared}\nown last line of document {i}" if i % 2 else
                 f"own first line of document {i}\nown middle line of document {i}" for i in range(60)]
        docs = spark.createDataFrame([(doc_id, t) for t in texts], "doc_id long, text string")
        kept = [r.text for r in lines.drop_repeated_lines(docs).collect()]
        assert len(kept) == 60 and sum(shared in t for t in kept) == 1
        assert sorted(t.replace(f"\n{shared}", "") for t in kept) == sorted(t.replace(f"\n{shared}", "") for t in texts)


def plain_fingerprint(text):
    words = (text or "").lower().split()
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_brute_force(spark):
    rng = random.Random(2)
    base = [str(i) for i in range(600)]
    near = []
    for _ in range(60):
        words = list(base)
        for _ in range(rng.randint(0, 12)):
            words[rng.randrange(len(words))] = rng.choice("pqr")
        near.append(" ".join(words))
    docs = made(spark, [*near, "Ab cd", "aB  CD", "", None, "  ", *(" ".join(rng.choices("stuvw", k=9)) for _ in range(200))])
    rows = sorted((r.doc_id, plain_fingerprint(r.text)) for r in docs.collect() if r.doc_id is not None)
    prints, group = np.array([p for _, p in rows], np.uint64), list(range(len(rows)))
    for _ in rows:  # the smallest label spreads over links until nothing changes
        spread = [min(group[j] for j in np.flatnonzero(np.bitwise_count(prints ^ p) <= 4)) for p in prints]
        if spread == group:
            break
        group = spread
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert len(got) == len(rows) + 1
    assert all(got[i] == (f"{p:016x}", g) for (i, p), g in zip(rows, group, strict=True))
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(set(group))


def test_groups_without_ids_leave_one_document(spark):
    copied, known, other = (" ".join(random.Random(i).choices("abcdefgh", k=90)) for i in range(3))
    rows = [*[(None, copied)] * 9, (None, copied.upper()), (4, known), (4, known.upper()), (None, known), (None, other)]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text.lower()) for r in kept) == sorted([(0, copied), (4, known), (0, other)])


def test_every_close_pair_is_linked(spark):
    rng = np.random.default_rng(3)
    start = rng.integers(0, 2**63, 400, dtype=np.uint64)
    flips = np.array([sum(1 << int(b) for b in rng.choice(64, 4, False)) for _ in start], np.uint64)
    prints = np.unique(np.concatenate([start, start ^ flips])).view(np.int64)
    found = simhash.fingerprint_links(spark.createDataFrame([(int(p),) for p in prints], "fingerprint long"), 4)
    linked = {frozenset(map(int, e)) for e in found.collect()}
    assert all(frozenset((int(a), int(b))) in linked for a, b in zip(start.view(np.int64), (start ^ flips).view(np.int64), strict=True))


def test_mix_meets_its_targets(spark):
    docs = made(spark, ["w " * (i % 50) for i in range(900)], ("a", "b", "b", "b", "b", "b", "c", None))
    rows = mixing.mix_sources(docs, mixing.word_count("text")).collect()
    assert len(rows) == 901 and all(0 <= r.taken <= 3 * r.size for r in rows)
    by = {r.source: [r.source_size, r.target, 0] for r in rows}
    for r in rows:
        by[r.source][2] += r.taken
    assert all(taken == round(target) for _, target, taken in by.values())
    assert round(sum(t for _, t, _ in by.values())) == sum(r.size for r in rows)
    # Sources c and a NULL one follow a and b; the weights are 1, 2, 3 and 1 again.
    weight = {"a": 1, "b": 2, "c": 3, None: 1}
    free = {s: t / weight[s] for s, (size, t, _) in by.items() if t < 3 * size - 1e-6}
    assert max(free.values()) - min(free.values()) < 1e-6
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(docs.repartition(7), mixing.word_count("text")).collect()))


def test_budgets_hold_without_ids(spark):
    rows = [(None, f"text {i} " + "w " * 48, "a" if i % 3 else "b") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    words = {r.source: r.n for r in mixing.mixed_documents(docs).groupBy("source").agg(F.sum(mixing.word_count("text")).alias("n")).collect()}
    assert 10_000 <= words["a"] < 10_050 and 20_000 <= words["b"] < 20_050


def test_mix_of_nothing(spark):
    assert mixing.mixed_documents(made(spark, []).limit(0)).count() == 0
    empty = mixing.mix_sources(made(spark, ["", None]).filter("doc_id is not null"), mixing.word_count("text")).collect()
    assert [r.taken for r in empty] == [0, 0]
    copies = mixing.mixed_documents(made(spark, ["a b c"] * 9, ("a", "b", "b")))
    assert copies.columns == made(spark, []).columns and copies.filter(F.col("doc_id") == 0).count() <= 3
