"""Rating operators: numeric ratings, statistics, genre search and top-k lists.

A rating is numeric only when, stripped of white space, it is a plain ASCII decimal.
Anything else (absent, empty, '暂无', '8.5分', 'nan', '1e1', full-width digits) is no
rating: statistics ignore it and rankings sort it as 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinecat.functions.text import non_null_items, numeric_rating, source_or_unknown, strip_ws
from cinecat.operators.records import distinct_records


def rated_movies(records: DataFrame) -> DataFrame:
    """Records with a numeric rating, the rating as a double; title as stored."""
    recs = distinct_records(records, "title", "rating")
    return recs.select("snapshot", "seq", "title", numeric_rating("rating").alias("rating_value")).filter(
        F.col("rating_value").isNotNull()
    )


EXACT = "decimal(38,18)"


def exact_rating(c: str = "rating"):
    """The numeric rating as an exact decimal, NULL when not numeric or too long to fit."""
    return F.when(numeric_rating(c).isNotNull(), strip_ws(c)).try_cast(EXACT)


def exact_mean(value: str = "rating_value", exact: str = "rating_exact"):
    """Mean whose value does not depend on the order rows are summed in.

    The ratings are summed as exact decimals and the total is converted to a double once,
    so every partitioning (and every engine that sums exactly) yields the same double. If
    a rating does not fit the decimal or the total overflows, the double average is used.
    """
    total = F.try_sum(exact)
    exact_ok = (F.count(exact) == F.count(value)) & total.isNotNull()
    return F.when(exact_ok, total.cast("double") / F.count(value)).otherwise(F.avg(value))


def _stats(value: str = "rating_value", exact: str = "rating_exact"):
    return [
        F.count(value).alias("n"),
        exact_mean(value, exact).alias("mean"),
        F.max(value).alias("max"),
        F.min(value).alias("min"),
    ]


def rating_stats(records: DataFrame) -> DataFrame:
    """Count, mean, max and min of numeric ratings; no row when nothing is rated."""
    recs = distinct_records(records, "rating")
    rated = recs.select(numeric_rating("rating").alias("rating_value"), exact_rating().alias("rating_exact")).filter(
        F.col("rating_value").isNotNull()
    )
    return rated.agg(*_stats()).filter(F.col("n") > 0)


def rating_stats_by_source(records: DataFrame) -> DataFrame:
    """Rating statistics per source; sources without a numeric rating give no row."""
    recs = distinct_records(records, "source", "rating")
    rated = recs.select(
        source_or_unknown().alias("source"), numeric_rating("rating").alias("rating_value"),
        exact_rating().alias("rating_exact"),
    ).filter(F.col("rating_value").isNotNull())
    return rated.groupBy("source").agg(*_stats())


def rating_stats_by_genre(records: DataFrame) -> DataFrame:
    """Rating statistics per genre; each rated record counts once per distinct genre it lists."""
    recs = distinct_records(records, "genres", "rating")
    rated = recs.select(
        numeric_rating("rating").alias("rating_value"), exact_rating().alias("rating_exact"), "genres"
    ).filter(F.col("rating_value").isNotNull())
    per_genre = rated.select(
        "rating_value", "rating_exact", F.explode(F.array_distinct(non_null_items("genres"))).alias("genre")
    )
    return per_genre.groupBy("genre").agg(*_stats())


def filter_by_genre(records: DataFrame, genre: str = "科幻") -> DataFrame:
    """Records whose genre list contains the genre exactly; title, rating, year and genres as stored."""
    recs = distinct_records(records, "title", "rating", "year", "genres")
    return recs.filter(F.array_contains("genres", genre)).select("snapshot", "seq", "title", "rating", "year", "genres")


def _sort_value():
    return F.coalesce(numeric_rating("rating"), F.lit(0.0))


def top_movies_by_genre(records: DataFrame, genre: str = "科幻", k: int = 5) -> DataFrame:
    """The k best-rated records of one genre; unrated ones count as 0, ties by (snapshot, seq)."""
    order = [F.desc("sort_value"), F.asc("snapshot"), F.asc("seq")]
    candidates = filter_by_genre(records, genre).select("snapshot", "seq", "title", "rating", _sort_value().alias("sort_value"))
    top = candidates.orderBy(*order).limit(k)
    # Numbers the k limited rows only.
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "snapshot", "seq", "title", "rating")


def top_movies_per_genre(records: DataFrame, k: int = 5) -> DataFrame:
    """For every genre, its k best-rated records.

    The row_number() <= k filter is planned as a partial per-genre limit before the shuffle,
    so even a genre carrying a third of all records ships at most k rows per map task.
    """
    recs = distinct_records(records, "title", "rating", "genres")
    cand = recs.select(
        "snapshot",
        "seq",
        "title",
        "rating",
        _sort_value().alias("sort_value"),
        F.explode(F.array_distinct(non_null_items("genres"))).alias("genre"),
    )
    w = Window.partitionBy("genre").orderBy(F.desc("sort_value"), F.asc("snapshot"), F.asc("seq"))
    return (
        cand.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("genre", "rank", "snapshot", "seq", "title", "rating")
    )


def preview_movies(records: DataFrame, k: int = 5) -> DataFrame:
    """Title and rating of the first k records by (snapshot, seq); NULL shows as 'N/A'."""
    recs = distinct_records(records, "title", "rating")
    order = [F.asc("snapshot"), F.asc("seq")]
    top = recs.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        F.coalesce("title", F.lit("N/A")).alias("title"),
        F.coalesce("rating", F.lit("N/A")).alias("rating"),
    )
