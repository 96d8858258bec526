"""The whole crawl over stored pages, as one batch job.

feeds -> seed list pages -> links on fetched list pages -> deduplicated frontier ->
fetched detail pages of frontier links -> per-site records -> clean, default titles,
admit (optionally capped) -> snapshot, genre statistics file and end-of-crawl summary.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinecat.functions.order import ranked
from cinecat.functions.text import clean_list, default_title, is_admitted_title
from cinecat.operators import extract, fetch, links
from cinecat.operators.reports import catalog_summary, genre_stats_json
from cinecat.schema import EXTRACTED_SCHEMA
from cinecat.session import run_dir
from cinecat.sources import versioned
from cinecat.sources.tables import read_table
from cinecat.sources.writers import write_json_lines, write_text


def crawl_records(pages: DataFrame, feeds: DataFrame, frontier: DataFrame) -> DataFrame:
    """One record, with a default title, per fetched detail page that a frontier link leads to.

    A film page that was fetched again counts once, as its latest successful fetch. Which
    pages to parse is settled on narrow columns, so only their bodies enter the last join and
    the Python extraction stage.
    """
    detail = pages.filter(links.successful(pages) & extract.site_of("url").isNotNull())
    latest = fetch.latest_fetches(detail).join(frontier.select("url"), "url", "left_semi").select("page_id")
    recs = extract.extract_records(detail.join(latest, "page_id", "left_semi"))
    return recs.withColumn("title", default_title("title"))


def genre_coverage_stats(records: DataFrame) -> DataFrame:
    """Every genre on any record, with the number of admitted records listing it (0 if none)."""
    per = records.select(is_admitted_title("title").alias("admitted"), F.explode(F.array_distinct(clean_list("genres"))).alias("genre"))
    counts = per.groupBy("genre").agg(F.count_if("admitted").cast("long").alias("n"))
    return ranked(counts, [F.desc("n"), F.asc("genre")], "pos")


def crawl_snapshot_from_pages(spark: SparkSession, tables_dir: str, ts: dt.datetime | None = None,
                              cap: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Run the crawl over stored pages and write its snapshot, statistics and summary.

    Returns one row: the snapshot name, links in the frontier, pages extracted, records
    admitted, and the end-of-crawl summary (records per source, vocabulary size, top genres).
    """
    out = out_dir or run_dir(spark, "crawl")
    when = ts or dt.datetime(2026, 12, 31, 23, 59, 59)
    stamp = when.strftime("%Y%m%d_%H%M%S")
    pages = read_table(spark, tables_dir, "fetched_pages")
    feeds = read_table(spark, tables_dir, "list_feeds")

    links.new_links(pages, feeds).write.mode("overwrite").parquet(f"{out}/frontier")
    frontier = spark.read.parquet(f"{out}/frontier")

    crawl_records(pages, feeds, frontier).write.mode("overwrite").parquet(f"{out}/extracted")
    extracted = spark.read.parquet(f"{out}/extracted")

    admitted = extracted.filter(is_admitted_title("title"))
    if cap is not None:
        admitted = admitted.orderBy("page_id").limit(cap)
    # Count the records and note the last page while writing them, in one pass.
    seen = Observation("crawl")
    ordered = admitted.orderBy("page_id").withColumn("crawl_time", F.lit(when.strftime("%Y-%m-%d %H:%M:%S")))
    staged = ordered.observe(seen, F.count(F.lit(1)).alias("n"), F.max("page_id").alias("last"))
    staging = f"{out}/snapshots/_staging_{stamp}"
    write_json_lines(staged, staging)
    n, last = seen.get["n"], seen.get["last"]
    name = f"movies_{n}_items_{stamp}.json"
    written_schema = T.StructType(EXTRACTED_SCHEMA.fields + [T.StructField("crawl_time", T.StringType())])
    snapshot = spark.read.schema(written_schema).json(staging).limit(0)
    if n > 0:
        versioned.rename(spark, staging, f"{out}/snapshots/{name}")
        snapshot = spark.read.schema(snapshot.schema).json(f"{out}/snapshots/{name}")
        # Under a cap, genres of records past the last kept page are not counted.
        counted = extracted if cap is None else extracted.filter(F.col("page_id") <= F.lit(last))
        stats = genre_coverage_stats(counted)
        write_text(genre_stats_json(stats).coalesce(1), f"{out}/genre_statistics.json")
    else:
        versioned.remove_own(spark, staging)

    as_records = snapshot.select(F.lit(name).alias("snapshot"), F.col("page_id").alias("seq"), "genres", "source", "title")
    summary = catalog_summary(as_records)
    return summary.select(
        F.lit(name).alias("snapshot"),
        F.lit(frontier.count()).cast("long").alias("links"),
        F.lit(extracted.count()).cast("long").alias("pages_extracted"),
        "movies_count",
        "source_counts",
        "genres_found",
        "top_genres",
    )
