"""Catalog insights against brute-force Python over the same records."""

import unicodedata

from cinecat.operators import insights
from cinecat.sources.tables import read_table


def test_alias_candidates_group_labels_by_normalized_key(spark, tables_dir):
    recs = read_table(spark, tables_dir, "movie_records")
    counts = {}
    for r in recs.select("snapshot", "seq", "genres").distinct().collect():
        for g in r.genres or []:
            if g is not None:
                counts[g] = counts.get(g, 0) + 1
    groups = {}
    for label, n in counts.items():
        groups.setdefault(unicodedata.normalize("NFKC", label).casefold().strip(), []).append((label, n))
    expected = {k: sorted(v) for k, v in groups.items() if len(v) >= 2}
    got = {r.key: sorted((x.label, x.n) for x in r.labels) for r in insights.genre_alias_candidates(recs).collect()}
    assert got == expected
    assert all(r.occurrences == sum(x.n for x in r.labels) for r in insights.genre_alias_candidates(recs).collect())
