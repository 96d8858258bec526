"""Genre analytics over stored movie records.

Genre items compare exactly as stored unless a function says it cleans them. NULL lists
and NULL items are ignored; the empty string is a genre.

Aggregates explode genre lists and group by genre with a map-side combine, so a dominant
genre is reduced to one row per map task before the shuffle. Ties that follow the first
occurrence (snapshot by code point, then seq, then list position) are resolved in two
hash-aggregate steps: (genre, snapshot) with a packed (seq, pos) minimum, then genre over
that much smaller result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinecat.functions.order import broadcast_if_small, checkpointed, pack_order, ranked
from cinecat.functions.text import clean_list, film_year, is_admitted_title, non_null_items, strip_ws
from cinecat.operators.records import distinct_records


def record_count(records: DataFrame) -> Column:
    """Scalar subquery: the number of distinct (snapshot, seq) records."""
    return distinct_records(records).select(F.count(F.lit(1))).scalar()


def genre_occurrences(records: DataFrame, genres: str = "genres", *extra: str) -> DataFrame:
    """One row per non-NULL genre item of each distinct record, with its list position."""
    return occurrences_of(distinct_records(records, genres, *extra), genres, *extra)


def occurrences_of(recs: DataFrame, genres: str = "genres", *extra: str) -> DataFrame:
    """Genre items with positions, from records that are already distinct.

    The outer generator keeps Catalyst from pushing an inferred non-empty-list filter below
    the deduplication, so other aggregates over the same distinct records (the record
    total) can reuse its shuffle; empty and NULL lists yield a NULL genre, dropped here.
    """
    return recs.select(
        "snapshot", "seq", *extra, F.posexplode_outer(genres).alias("pos", "genre")
    ).filter(F.col("genre").isNotNull())


def genre_occurrence_counts(records: DataFrame, distinct: bool = False) -> DataFrame:
    """Per genre: occurrences n and the first occurrence (snapshot, packed seq/pos key).

    With distinct=True the input already holds one row per (snapshot, seq).
    """
    occ = occurrences_of(records) if distinct else genre_occurrences(records)
    per_snapshot = occ.groupBy("genre", "snapshot").agg(
        F.count(F.lit(1)).alias("n"), F.min(pack_order("seq", "pos")).alias("first_key")
    )
    return per_snapshot.groupBy("genre").agg(
        F.sum("n").alias("n"),
        F.min(F.struct("snapshot", "first_key")).alias("first"),
    )


def _by_count_then_first() -> list[Column]:
    return [F.desc("n"), F.asc("first.snapshot"), F.asc("first.first_key")]


def genre_distribution(records: DataFrame) -> DataFrame:
    """Occurrences per genre, share of records in percent, and rank (n desc, first occurrence)."""
    # Counts and the record total read the same distinct records, so Spark computes that
    # shuffle once and reuses it for the scalar subquery.
    recs = distinct_records(records, "genres")
    counts = genre_occurrence_counts(recs, distinct=True)
    total = recs.select(F.count(F.lit(1))).scalar()
    with_pct = counts.select("genre", "n", (F.col("n") / total * 100).alias("pct"), "first")
    return ranked(with_pct, _by_count_then_first()).select("genre", "n", "pct", F.col("rank").cast("int"))


def top_genres(records: DataFrame, k: int = 15, distinct: bool = False) -> DataFrame:
    """The k genres with the most occurrences, with shares; the data behind the bar chart.

    With distinct=True the input already holds one row per (snapshot, seq).
    """
    recs = records if distinct else distinct_records(records, "genres")
    counts = genre_occurrence_counts(recs, distinct=True)
    total = recs.select(F.count(F.lit(1))).scalar()
    top = counts.orderBy(*_by_count_then_first()).limit(k)
    # The window sees at most k rows: it numbers the limited result, never the input.
    w = Window.orderBy(*_by_count_then_first())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "genre",
        "n",
        (F.col("n") / total * 100).alias("pct"),
    )


def genre_movie_counts(records: DataFrame) -> DataFrame:
    """Records listing each genre (a repeat counts once), ranked by n desc then genre."""
    recs = distinct_records(records, "genres")
    counts = (
        recs.select(F.explode(F.array_distinct(non_null_items("genres"))).alias("genre"))
        .groupBy("genre")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return ranked(counts, [F.desc("n"), F.asc("genre")]).select("genre", "n", "rank")


def genre_record_counts(records: DataFrame) -> DataFrame:
    """Records listing each genre, unranked."""
    recs = distinct_records(records, "genres")
    return (
        recs.select(F.explode(F.array_distinct(non_null_items("genres"))).alias("genre"))
        .groupBy("genre")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def genre_vocabulary(records: DataFrame, admitted_only: bool = False) -> DataFrame:
    """Distinct genre items, optionally only from admitted records.

    Copies of a record add no genre, so only the genres themselves are deduplicated.
    """
    if admitted_only:
        records = records.filter(is_admitted_title(strip_ws("title")))
    return records.select(F.explode("genres").alias("genre")).filter(F.col("genre").isNotNull()).distinct()


def combination_key(genres: str | Column = "genres") -> Column:
    """The whole list's items sorted by code point and joined with '+', repeats kept."""
    items = non_null_items(genres)
    return F.array_join(F.array_sort(items), "+")


def combination_counts(records: DataFrame) -> DataFrame:
    """Per combination of two or more items: records n and the first record (snapshot, seq)."""
    recs = distinct_records(records, "genres").filter(F.size(non_null_items("genres")) >= 2)
    per_snapshot = recs.groupBy(combination_key().alias("combo"), "snapshot").agg(
        F.count(F.lit(1)).alias("n"), F.min("seq").alias("first_seq")
    )
    return per_snapshot.groupBy("combo").agg(
        F.sum("n").alias("n"), F.min(F.struct("snapshot", "first_seq")).alias("first")
    )


def _combo_order() -> list[Column]:
    return [F.desc("n"), F.asc("first.snapshot"), F.asc("first.first_seq")]


def genre_combinations(records: DataFrame) -> DataFrame:
    """Whole-list combinations with their record counts and rank."""
    return ranked(combination_counts(records), _combo_order()).select("combo", "n", "rank")


def top_combinations(records: DataFrame, k: int = 20) -> DataFrame:
    """The k most common combinations, ties to the combination seen first."""
    top = combination_counts(records).orderBy(*_combo_order()).limit(k)
    w = Window.orderBy(*_combo_order())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "combo", "n")


def genre_cooccurrence(records: DataFrame) -> DataFrame:
    """Symmetric co-occurrence counts of genre pairs within a record, non-zero cells only.

    Each pair of list positions i < j adds one to (a_i, a_j) and to (a_j, a_i). A record is
    first reduced to its distinct genres with multiplicities c, so it contributes c_a * c_b
    to (a, b) and c_a * (c_a - 1) to the diagonal; the pairs of repeated items are never
    spelled out.
    """
    recs = distinct_records(records, "genres")
    items = non_null_items("genres")
    weighted = recs.select(
        F.transform(
            F.array_distinct(items),
            lambda g: F.struct(g.alias("g"), F.size(F.filter(items, lambda x: x == g)).cast("long").alias("c")),
        ).alias("gc")
    ).filter(F.size("gc") > 0)
    cells = weighted.select(
        F.inline(
            F.flatten(
                F.transform(
                    "gc",
                    lambda a: F.transform(
                        "gc",
                        lambda b: F.struct(
                            a["g"].alias("genre_a"),
                            b["g"].alias("genre_b"),
                            F.when(a["g"] == b["g"], a["c"] * (a["c"] - 1)).otherwise(a["c"] * b["c"]).alias("w"),
                        ),
                    ),
                )
            )
        )
    ).filter(F.col("w") > 0)
    return cells.groupBy("genre_a", "genre_b").agg(F.sum("w").cast("long").alias("n"))


def genre_matrix(records: DataFrame) -> DataFrame:
    """The zero-filled co-occurrence matrix over the whole vocabulary, in long form.

    Each vocabulary member is numbered; every row a generates the column numbers 1..V and
    an equi-join on that number names column b. The output has V*V rows by definition; the
    vocabulary side is broadcast only after its size is checked.
    """
    vocab = genre_vocabulary(records)
    numbered = checkpointed(ranked(vocab, [F.asc("genre")], "idx"))
    size = numbered.count()
    if size == 0:
        return numbered.select(
            F.col("genre").alias("genre_a"), F.col("genre").alias("genre_b"), F.lit(0).cast("long").alias("n")
        ).limit(0)
    rows = numbered.select(F.col("genre").alias("genre_a"), F.explode(F.sequence(F.lit(1), F.lit(size))).alias("idx"))
    cols = broadcast_if_small(numbered.select("idx", F.col("genre").alias("genre_b")))
    grid = rows.join(cols, "idx").select("genre_a", "genre_b")
    cells = genre_cooccurrence(records)
    return grid.join(cells, ["genre_a", "genre_b"], "left").select(
        "genre_a", "genre_b", F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )


def genre_coverage(records: DataFrame) -> DataFrame:
    """Every cleaned genre seen on any record, with its count of admitted records (0 if none)."""
    recs = distinct_records(records, "title", "genres").select(
        strip_ws("title").alias("title"), F.array_distinct(clean_list("genres")).alias("genres")
    )
    exploded = recs.select(is_admitted_title("title").alias("admitted"), F.explode("genres").alias("genre"))
    return exploded.groupBy("genre").agg(F.count_if("admitted").cast("long").alias("n"))


def genre_share_by_source(records: DataFrame) -> DataFrame:
    """Occurrences of each genre per source and the share of that source's records."""
    recs = distinct_records(records, "source", "genres").select(
        F.coalesce("source", F.lit("unknown")).alias("source"), "genres"
    )
    per_source = recs.groupBy("source").agg(F.count(F.lit(1)).alias("records"))
    # explode_outer keeps the inferred non-empty filter off the shared distinct records.
    occ = (
        recs.select("source", F.explode_outer("genres").alias("genre"))
        .filter(F.col("genre").isNotNull())
        .groupBy("source", "genre")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return occ.join(per_source, "source").select(
        "source", "genre", "n", "records", (F.col("n") / F.col("records") * 100).alias("pct")
    )


def genre_trend_by_year(records: DataFrame) -> DataFrame:
    """Records per (film year, genre); a repeated genre counts once per record."""
    recs = distinct_records(records, "year", "release_date", "genres")
    dated = recs.select(film_year().alias("year"), "genres").filter(F.col("year").isNotNull())
    return (
        dated.select("year", F.explode(F.array_distinct(non_null_items("genres"))).alias("genre"))
        .groupBy("year", "genre")
        .agg(F.count(F.lit(1)).alias("n"))
    )
