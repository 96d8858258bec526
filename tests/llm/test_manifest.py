"""Merkle manifests against trees built node by node."""

from __future__ import annotations

import hashlib

import pytest

from cinecat.llm import manifest


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves: list[str], fanout: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each leaf what stands before and after it on every level."""
    proofs, places, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for i, at in enumerate(places):
            start = at - at % fanout
            proofs[i].append(("".join(nodes[start:at]), "".join(nodes[at + 1:start + fanout])))
        nodes = [sha(*nodes[i:i + fanout]) for i in range(0, len(nodes), fanout)]
        places = [at // fanout for at in places]
    return nodes[0], proofs


def expected(rows: list[tuple], fanout: int) -> list[tuple]:
    """Rows are (id, group, value); returns (id, leaf, subroot, root, proof)."""
    def leaf(row):
        return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))

    groups = sorted({r[1] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    trees = []
    for group in groups:
        members = sorted(((r[0] is not None, r[0] or 0, leaf(r)) for r in rows if r[1] == group))
        trees.append((members, *tree([m[2] for m in members], fanout)))
    root, tops = tree([t[1] for t in trees], fanout)
    return [((i if known else None), digest, subroot, root, proof + top)
            for (members, subroot, proofs), top in zip(trees, tops, strict=True)
            for (known, i, digest), proof in zip(members, proofs, strict=True)]


def proved(spark, rows, fanout):
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(3)
    return manifest.merkle_manifest(docs, manifest.leaf("doc_id", "lang", "text"), "lang", "doc_id", fanout=fanout)


ODD = [(None, "en", "a"), (None, "en", None), (None, None, ""), (5, None, "é"), (7, "de", "x" * 100_000), (8, "en", "b"), (8, "en", "b"), (9, "en", "c")]
LARGE = [(i * 3, "en" if i % 3 else "fr", str(i)) for i in range(3_500)] + [(1, "one", "alone")]


@pytest.mark.parametrize(("rows", "fanout"), [(ODD, 2), (ODD, 3), (LARGE, 2), ([(1, None, "only")], 2)])
def test_digests_and_proofs_equal_a_plain_tree(spark, rows, fanout):
    got = [(r.doc_id, r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof]) for r in proved(spark, rows, fanout).collect()]
    assert sorted(got, key=repr) == sorted(expected(rows, fanout), key=repr)


def test_a_proof_leads_to_the_root_only_from_its_own_leaf(spark):
    rows = proved(spark, LARGE[:40], 2).withColumns({
        "right": manifest.fold("leaf", "proof"), "wrong": manifest.fold("subroot", "proof")}).collect()
    assert all(r.right == r.root != r.wrong for r in rows)


def test_an_empty_table_has_no_proofs(spark):
    docs = spark.createDataFrame([], "doc_id long, lang string, text string")
    assert manifest.merkle_manifest(docs, manifest.leaf("doc_id"), "lang", "doc_id").count() == 0
