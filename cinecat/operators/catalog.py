"""Catalog-level operators: counts, per-snapshot profiles, field coverage, the URL-keyed
catalog and snapshot comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinecat.functions.text import (
    is_admitted_title,
    is_filled,
    list_is_filled,
    numeric_rating,
    snapshot_time,
    source_or_unknown,
    strip_ws,
)
from cinecat.operators.records import admit, clean_columns, distinct_records
from cinecat.schema import CONTENT_FIELDS, LIST_FIELDS

CATALOG_COLUMNS = ("url", "title", "genres", "rating", "source", "crawl_time", "snapshot", "seq", "versions")


def movie_count(records: DataFrame) -> DataFrame:
    """One row: the number of distinct records, 0 for empty input."""
    return distinct_records(records).agg(F.count(F.lit(1)).alias("movies_count"))


def source_distribution(records: DataFrame) -> DataFrame:
    """Records per source as stored, NULL counted as 'unknown'."""
    recs = distinct_records(records, "source")
    return recs.groupBy(source_or_unknown().alias("source")).agg(F.count(F.lit(1)).alias("n"))


def snapshot_profile(records: DataFrame) -> DataFrame:
    """Per snapshot: records, distinct URLs, admitted and rated records and crawl-time range.

    Copies of a record are identical, so each row is first reduced to the flags the profile
    needs; deduplicating those narrow rows moves far less data than the raw text.
    """
    flags = records.select(
        "snapshot",
        "seq",
        "url",
        "crawl_time",
        is_admitted_title(strip_ws("title")).alias("admitted"),
        numeric_rating("rating").isNotNull().alias("rated"),
    ).distinct()
    return flags.groupBy("snapshot").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("url").alias("distinct_urls"),
        F.count_if("admitted").cast("long").alias("admitted"),
        F.count_if("rated").cast("long").alias("rated"),
        F.min("crawl_time").alias("first_crawl"),
        F.max("crawl_time").alias("last_crawl"),
    )


def field_coverage_by_source(records: DataFrame) -> DataFrame:
    """For each source and content field: records, records with the field present, and with it filled.

    Each row is reduced to two flags per field before copies are removed, so long texts are
    never shuffled. One aggregate then counts all flags per source, and the wide row is
    unpivoted to one row per field.
    """
    flags = []
    for f in CONTENT_FIELDS:
        filled = list_is_filled(f) if f in LIST_FIELDS else is_filled(f)
        flags.append(F.col(f).isNotNull().alias(f"present__{f}"))
        flags.append(filled.alias(f"filled__{f}"))
    recs = records.select("snapshot", "seq", source_or_unknown().alias("source"), *flags).distinct()
    aggs = [F.count(F.lit(1)).alias("records")]
    for f in CONTENT_FIELDS:
        aggs.append(F.count_if(f"present__{f}").cast("long").alias(f"present__{f}"))
        aggs.append(F.count_if(f"filled__{f}").cast("long").alias(f"filled__{f}"))
    wide = recs.groupBy("source").agg(*aggs)
    per_field = F.array(
        *[
            F.struct(F.lit(f).alias("field"), F.col(f"present__{f}").alias("present"), F.col(f"filled__{f}").alias("filled"))
            for f in CONTENT_FIELDS
        ]
    )
    return wide.select("source", "records", F.inline(per_field)).select("source", "field", "records", "present", "filled")


def _version_order() -> Column:
    return F.struct("crawl_time", "snapshot", "seq")


def latest_versions(admitted: DataFrame) -> DataFrame:
    """Per URL the version with the greatest (crawl_time, snapshot, seq), and the version count."""
    payload = F.struct(*[F.col(c) for c in CATALOG_COLUMNS if c != "versions" and c != "url"])
    agg = admitted.groupBy("url").agg(
        F.max_by(payload, _version_order()).alias("v"), F.count(F.lit(1)).alias("versions")
    )
    return agg.select("url", *[F.col(f"v.{c}").alias(c) for c in CATALOG_COLUMNS if c not in ("url", "versions")], "versions")


def admitted_versions(records: DataFrame) -> DataFrame:
    """Cleaned, admitted records with the catalog's columns."""
    recs = distinct_records(records, "title", "genres", "rating", "source", "crawl_time", "url")
    return admit(clean_columns(recs))


def upsert_movie_catalog(records: DataFrame) -> DataFrame:
    """The catalog keyed by detail URL: each URL's latest admitted version and its version count."""
    return latest_versions(admitted_versions(records))


def merge_catalog(catalog: DataFrame, ledger: DataFrame, admitted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge admitted record versions into a catalog; returns (catalog, ledger).

    The ledger holds the (url, snapshot, seq) of every version already merged, so a batch
    that is processed again adds nothing: versions only count unseen keys, and a catalog row
    is replaced only by a strictly later version.
    """
    keys = admitted.select("url", "snapshot", "seq").distinct()
    fresh = keys.join(ledger.select("snapshot", "seq"), ["snapshot", "seq"], "left_anti")
    new_ledger = ledger.select("url", "snapshot", "seq").unionByName(fresh)
    added = fresh.groupBy(F.col("url").alias("a_url")).agg(F.count(F.lit(1)).alias("added"))
    incoming = latest_versions(admitted).select(*[F.col(c).alias(f"i_{c}") for c in CATALOG_COLUMNS if c != "versions"])
    old = catalog.select(*[F.col(c).alias(f"o_{c}") for c in CATALOG_COLUMNS])
    joined = old.join(incoming, F.col("o_url") == F.col("i_url"), "full_outer").withColumn(
        "m_url", F.coalesce("o_url", "i_url")
    )
    joined = joined.join(added, F.col("m_url") == F.col("a_url"), "left")
    take_new = F.col("i_url").isNotNull() & (
        F.col("o_url").isNull()
        | (F.struct("i_crawl_time", "i_snapshot", "i_seq") > F.struct("o_crawl_time", "o_snapshot", "o_seq"))
    )
    cols = []
    for c in CATALOG_COLUMNS:
        if c == "versions":
            cols.append((F.coalesce("o_versions", F.lit(0)) + F.coalesce("added", F.lit(0))).cast("long").alias("versions"))
        elif c == "url":
            cols.append(F.col("m_url").alias("url"))
        else:
            cols.append(F.when(take_new, F.col(f"i_{c}")).otherwise(F.col(f"o_{c}")).alias(c))
    return joined.select(*cols), new_ledger


def snapshot_diff(records: DataFrame) -> DataFrame:
    """URLs added or removed between the two newest snapshots (by the time in their names)."""
    snaps = records.select("snapshot").distinct().select("snapshot", snapshot_time("snapshot").alias("t"))
    order = [F.desc_nulls_last("t"), F.desc("snapshot")]
    two = snaps.orderBy(*order).limit(2)
    w = Window.orderBy(*order)
    roles = two.select("snapshot", F.when(F.row_number().over(w) == 1, "new").otherwise("old").alias("role"))
    both = roles.select(F.count(F.lit(1))).scalar()
    # roles has at most two rows, so the broadcast is bounded.
    urls = records.select("snapshot", "url").join(F.broadcast(roles), "snapshot").select("url", "role").distinct()
    per_url = urls.groupBy("url").agg(
        F.max(F.col("role") == "new").alias("in_new"), F.max(F.col("role") == "old").alias("in_old")
    )
    return per_url.filter((F.col("in_new") != F.col("in_old")) & (both == 2)).select(
        "url", F.when(F.col("in_new"), "added").otherwise("removed").alias("change")
    )

