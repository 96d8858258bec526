"""Approximate aggregates for very large record sets.

- Distinct URLs per source: HyperLogLog++ (approx_count_distinct), mergeable partial
  sketches, one pass.
- Frequent genres: a Misra-Gries summary per partition with a fixed number of counters,
  merged by summing. Each partition's counters undercount by at most N_p / (m + 1), so the
  merged estimate undercounts by at most T / (m + 1) over T occurrences.
- Rating quantiles per genre: Greenwald-Khanna sketches (percentile_approx).
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinecat.functions.text import non_null_items, numeric_rating, source_or_unknown
from cinecat.operators.genres import genre_occurrences
from cinecat.operators.records import distinct_records
from cinecat.session import ship_package

# Counters kept per partition by the frequent-genre summary; the error bound is T / (m + 1).
HEAVY_HITTER_COUNTERS = 4000


def approx_distinct_urls_by_source(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct URLs per source (NULL source as 'unknown')."""
    return records.groupBy(source_or_unknown().alias("source")).agg(
        F.greatest(F.approx_count_distinct("url", rsd), F.lit(1)).cast("long").alias("urls_est")
    )


def _misra_gries(batches: Iterator[pa.RecordBatch], counters: int) -> Iterator[pa.RecordBatch]:
    """Summarise one partition's genre stream with at most `counters` counters.

    Each Arrow batch is counted exactly with a vectorized value_counts and merged into the
    summary; when the summary exceeds its size, the (m+1)-th largest count is subtracted
    from all counters and non-positive ones are dropped (the Misra-Gries reduction).
    """
    summary: dict[str, int] = {}
    total = 0
    for batch in batches:
        col = batch.column(0)
        total += len(col)
        if len(col) == 0:
            continue
        vc = pc.value_counts(col)
        for value, count in zip(vc.field("values").to_pylist(), vc.field("counts").to_pylist()):
            summary[value] = summary.get(value, 0) + count
        if len(summary) > counters:
            cut = sorted(summary.values(), reverse=True)[counters]
            summary = {g: c - cut for g, c in summary.items() if c > cut}
    genres = list(summary.keys())
    yield pa.RecordBatch.from_arrays(
        [pa.array(genres + [None], pa.string()), pa.array(list(summary.values()) + [0], pa.int64()),
         pa.array([0] * len(genres) + [total], pa.int64())],
        names=["genre", "count", "total"],
    )


def approx_top_genres(records: DataFrame, counters: int = HEAVY_HITTER_COUNTERS,
                      support: float = 0.01, margin: float = 0.0025) -> DataFrame:
    """Genres whose share of all occurrences is about `support` or more, with estimated counts.

    A genre is reported when its estimate reaches (support - margin) * T. With the default
    counters the undercount stays below 0.00025 * T, so every genre with at least 1% of the
    occurrences is reported and none below 0.5%.
    """
    ship_package(records.sparkSession)
    occ = genre_occurrences(records).select("genre")
    summaries = occ.mapInArrow(
        lambda it: _misra_gries(it, counters), "genre string, count long, total long"
    )
    merged = summaries.groupBy("genre").agg(F.sum("count").alias("n_est"), F.sum("total").alias("t"))
    total = merged.select(F.sum("t")).scalar()
    return merged.filter(F.col("genre").isNotNull() & (F.col("n_est") >= (support - margin) * total)).select(
        "genre", F.col("n_est").cast("long").alias("n_est")
    )


def approx_rating_quantiles_by_genre(records: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact rated-record count and approximate median and 90th percentile of ratings per genre."""
    recs = distinct_records(records, "genres", "rating")
    rated = recs.select(numeric_rating("rating").alias("r"), "genres").filter(F.col("r").isNotNull())
    per_genre = rated.select("r", F.explode(F.array_distinct(non_null_items("genres"))).alias("genre"))
    q = F.percentile_approx("r", [0.5, 0.9], accuracy)
    return per_genre.groupBy("genre").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "genre", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )
