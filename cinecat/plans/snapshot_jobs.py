"""Jobs over the stored snapshot folders (the snapshot_files table under a tables folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinecat.operators.ratings import rating_stats
from cinecat.session import run_dir
from cinecat.sources import snapshots
from cinecat.sources.tables import read_table
from cinecat.sources.writers import write_text


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "snapshot_files")


def list_snapshots(spark: SparkSession, tables_dir: str, suffix: str = ".json") -> DataFrame:
    return snapshots.list_snapshots(_files(spark, tables_dir), suffix)


def read_movies(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Read one snapshot file strictly. Without a path, the newest movie snapshot is read."""
    files = _files(spark, tables_dir)
    if path is None:
        row = snapshots.newest_candidate(files).select("path").first()
        if row is None:
            return snapshots.read_movies(files.limit(0), "")
        path = row["path"]
    return snapshots.read_movies(files, path)


def latest_snapshot(spark: SparkSession, tables_dir: str, name: str | None = None) -> DataFrame:
    return snapshots.latest_snapshot(_files(spark, tables_dir), name)


def download_all_snapshots(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read every snapshot file, skipping unreadable ones; store the records with their path
    and array position, and report readable and total file counts. Returns per-file status."""
    out = out_dir or run_dir(spark, "download_all")
    files = _files(spark, tables_dir)
    records, status = snapshots.read_all_snapshots(files)
    status.write.mode("overwrite").parquet(f"{out}/status")
    written = spark.read.parquet(f"{out}/status")
    records.write.mode("overwrite").parquet(f"{out}/records")
    written.agg(
        F.count_if("ok").cast("long").alias("readable_files"), F.count(F.lit(1)).alias("candidate_files")
    ).write.mode("overwrite").json(f"{out}/summary")
    return written


def publish_latest_snapshot(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Publish the newest snapshot's records to shared storage and verify the copy.

    Returns path, name, record count (NULL when the body is not a valid array, in which case
    nothing is published) and byte size.
    """
    target = target_dir or run_dir(spark, "published")
    newest = snapshots.newest_candidate(_files(spark, tables_dir))
    snapshots.allow_repeated_keys(newest.sparkSession)
    report = newest.select("path", "name", snapshots.element_count("body").alias("records"), F.col("size").alias("bytes"))
    report.write.mode("overwrite").parquet(f"{target}/_report")
    report = spark.read.parquet(f"{target}/_report")
    row = report.first()
    if row is not None and row["records"] is not None:
        copied = snapshots.publish_snapshot(snapshots.parse_records(newest, strict=False, keep=(), any_element=True), f"{target}/{row['name']}")
        if copied != row["records"]:
            raise RuntimeError(f"published {copied} records of {row['name']}, expected {row['records']}")
    return report


def download_latest_and_preview(spark: SparkSession, tables_dir: str, target_dir: str | None = None,
                                k: int = 5) -> DataFrame:
    """Copy the newest snapshot to the target folder, compute its rating statistics, and
    preview the title and rating of its first k records (absent shown as 'N/A')."""
    target = target_dir or run_dir(spark, "downloaded")
    newest = snapshots.newest_candidate(_files(spark, tables_dir))
    write_text(newest.select("body"), f"{target}/snapshot")
    body = spark.read.text(f"{target}/snapshot", wholetext=True).select(F.col("value").alias("body"))
    recs = snapshots.parse_records(body.withColumn("snapshot", F.lit("downloaded")), strict=False, keep=("snapshot",))
    recs.write.mode("overwrite").parquet(f"{target}/records")
    local = spark.read.parquet(f"{target}/records")
    rating_stats(local).write.mode("overwrite").parquet(f"{target}/rating_stats")
    return local.filter(F.col("seq") < k).select(
        (F.col("seq") + 1).cast("int").alias("rank"),
        F.coalesce("title", F.lit("N/A")).alias("title"),
        F.coalesce("rating", F.lit("N/A")).alias("rating"),
    )
