"""Catalog insights: cross-site overlap, snapshot growth, genre label variants and rating
histograms."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinecat.functions.text import (
    clean_list,
    film_year,
    is_admitted_title,
    non_null_items,
    numeric_rating,
    snapshot_time,
    source_or_unknown,
    strip_ws,
)
from cinecat.operators.records import distinct_records
from cinecat.session import ship_package


def duplicate_films_across_sites(records: DataFrame) -> DataFrame:
    """Films listed by more than one source: admitted records grouped by cleaned title and
    film year, keeping groups whose records come from two or more sources.

    Records without a source or a film year can't show that two sites list the same film, so
    they take no part. collect_set over sources is bounded by the number of sites, and the grouping combines
    map-side, so a film recurring everywhere stays one small row per map task.
    """
    recs = distinct_records(records, "title", "year", "release_date", "source").select(
        strip_ws("title").alias("title"), film_year().alias("year"), "source"
    ).filter("year is not null and source is not null")
    films = recs.filter(is_admitted_title("title")).groupBy("title", "year").agg(
        F.array_sort(F.collect_set("source")).alias("sources"), F.count(F.lit(1)).alias("records")
    )
    return films.filter(F.size("sources") >= 2)


def snapshot_growth(records: DataFrame) -> DataFrame:
    """Per snapshot, in order of the time in its name: distinct URLs, URLs seen in no earlier
    snapshot, and the running total of distinct URLs so far.

    Each URL's first snapshot is found with one grouped minimum; the running total runs
    over the per-snapshot result, one row per snapshot.
    """
    keyed = records.select("snapshot", "url").distinct().select(
        "snapshot", "url", F.struct(snapshot_time("snapshot").alias("t"), F.col("snapshot").alias("s")).alias("k")
    )
    per_snapshot = keyed.groupBy("snapshot").agg(F.count(F.lit(1)).alias("distinct_urls"))
    first = keyed.groupBy("url").agg(F.min("k").alias("k")).groupBy(F.col("k.s").alias("snapshot")).agg(
        F.count(F.lit(1)).alias("new_urls")
    )
    joined = per_snapshot.join(first, "snapshot", "left").select(
        "snapshot", snapshot_time("snapshot").alias("snapshot_time"), "distinct_urls",
        F.coalesce("new_urls", F.lit(0)).cast("long").alias("new_urls"),
    )
    w = Window.orderBy(F.asc_nulls_first("snapshot_time"), "snapshot").rowsBetween(Window.unboundedPreceding, 0)
    return joined.withColumn("total_urls", F.sum("new_urls").over(w).cast("long"))


@F.pandas_udf(T.StringType())
def _label_key(labels: pd.Series) -> pd.Series:
    return labels.map(lambda s: unicodedata.normalize("NFKC", s).casefold().strip())


def genre_alias_candidates(records: DataFrame) -> DataFrame:
    """Genre labels that differ only by case, width or surrounding white space.

    Occurrences are counted per raw label on the JVM first; only the distinct labels (the
    vocabulary) pass through Python for Unicode NFKC normalization and case folding. One
    row per normalized key with two or more raw labels: key, labels with their counts.
    """
    ship_package(records.sparkSession)
    recs = distinct_records(records, "genres")
    counts = recs.select(F.explode(non_null_items("genres")).alias("label")).groupBy("label").agg(
        F.count(F.lit(1)).alias("n")
    )
    keyed = counts.withColumn("key", _label_key("label"))
    grouped = keyed.groupBy("key").agg(
        F.array_sort(F.collect_list(F.struct("label", "n"))).alias("labels"),
        F.sum("n").cast("long").alias("occurrences"),
    )
    return grouped.filter(F.size("labels") >= 2)


RATING_BUCKETS = 10


def rating_histogram_by_source(records: DataFrame) -> DataFrame:
    """Numeric ratings per source in unit buckets [0,1), [1,2), ..., [9,10]; ratings above 10
    fall in the top bucket."""
    recs = distinct_records(records, "source", "rating")
    rated = recs.select(source_or_unknown().alias("source"), numeric_rating("rating").alias("r")).filter(
        F.col("r").isNotNull()
    )
    bucket = F.least(F.floor("r"), F.lit(RATING_BUCKETS - 1)).cast("int")
    return rated.groupBy("source", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n"))


def genre_spellings(records: DataFrame) -> DataFrame:
    """Each cleaned genre label with its genre's spelling: (label, spelling).

    Labels that differ only by case, width or padding are one genre, spelled like its most
    frequent label; ties go to the smallest by code point. Only distinct labels pass through
    Python.
    """
    ship_package(records.sparkSession)
    labels = distinct_records(records, "genres").select(F.explode(clean_list("genres")).alias("label"))
    keyed = labels.groupBy("label").agg(F.count(F.lit(1)).alias("n")).withColumn("key", _label_key("label"))
    best = Window.partitionBy("key").orderBy(F.desc("n"), "label")
    return keyed.select("label", F.first("label").over(best).alias("spelling"))


def normalize_genres(records: DataFrame, spellings: DataFrame) -> DataFrame:
    """Every record with one spelling per genre: snapshot, seq, url and genres.

    Labels keep their order, and a genre listed twice stays at its first place. NULL lists
    stay NULL and empty ones empty.
    """
    recs = distinct_records(records, "url", "genres").withColumn("genres", clean_list("genres"))
    items = recs.select("snapshot", "seq", "url", F.col("genres").isNull().alias("none"), F.posexplode_outer("genres").alias("pos", "label"))
    named = items.join(spellings, "label", "left")
    placed = F.when(F.col("pos").isNotNull(), F.struct("pos", "spelling"))
    lists = named.groupBy("snapshot", "seq", "url", "none").agg(F.array_sort(F.collect_list(placed)).alias("placed"))
    genres = F.array_distinct(F.transform("placed", lambda p: p["spelling"]))
    return lists.select("snapshot", "seq", "url", F.when(~F.col("none"), genres).alias("genres"))


def crawl_lag_by_source(log: DataFrame, pages: DataFrame) -> DataFrame:
    """Seconds between a page's fetch and the extraction of its records, per source.

    log holds one extraction per extraction_id, in the crawler host's local time; rows of
    either table that were delivered twice count once, and extractions of pages that are no
    longer stored are left out. Slow clocks give negative lags, which count as they are.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    crawled = F.timestamp_diff("SECOND", epoch, F.col("crawl_time").cast("timestamp_ntz")) - F.col("utc_offset") * 60
    runs = log.select("extraction_id", "page_id", source_or_unknown().alias("source"), crawled.alias("crawled")).distinct()
    fetched = pages.select("page_id", F.unix_seconds("fetched_at").alias("fetched")).distinct()
    lag = F.col("crawled") - F.col("fetched")
    return runs.join(fetched, "page_id").groupBy("source").agg(
        F.count(F.lit(1)).alias("records"), F.avg(lag).alias("mean_lag"), F.median(lag).alias("median_lag"),
        F.min(lag).alias("min_lag"), F.max(lag).alias("max_lag"))
