"""Movie snapshot files: listing, choosing, parsing and publishing.

A snapshot is one UTF-8 JSON array of record objects. Bodies are parsed on the JVM with
from_json into an array of VARIANT: malformed text gives NULL, each element is parsed on its
own, so a file may be larger than the largest VARIANT, and schema_of_variant lets a strict
read reject elements that are not objects and values of the wrong type. The last of repeated
keys in an object counts.

Strict reads (a single chosen snapshot) fail the job on any defect. Tolerant reads (many
files) mark a file unreadable instead and carry on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinecat.functions.text import is_snapshot_name
from cinecat.schema import LIST_FIELDS, RECORD_FIELDS

_STRING_TYPES = ("VOID", "STRING")
_LIST_TYPES = ("VOID", "ARRAY<STRING>", "ARRAY<VOID>")


def list_snapshots(files: DataFrame, suffix: str = ".json") -> DataFrame:
    """Files whose name ends with suffix (all files for ''), with path, name, size and time."""
    picked = files if suffix == "" else files.filter(F.col("name").endswith(suffix))
    return picked.select("path", "name", "size", "modified")


def snapshot_candidates(files: DataFrame) -> DataFrame:
    """Files named like movie snapshots; statistics, notes and markers never qualify."""
    return files.filter(is_snapshot_name("name"))


def newest_candidate(files: DataFrame, name: str | None = None) -> DataFrame:
    """The newest snapshot file (greatest modified, then name), or the newest with that name.

    The choice is made on file metadata only; the body is joined back for the one file.
    """
    cands = snapshot_candidates(files)
    if name is not None:
        cands = cands.filter(F.col("name") == name)
    chosen = cands.select("path", "name", "modified").orderBy(F.desc("modified"), F.desc("name")).limit(1)
    # chosen has at most one row, so broadcasting it is bounded.
    return files.join(F.broadcast(chosen.select("path")), "path")


def parsed_array(body: str | Column = "body") -> Column:
    """The body as ARRAY<VARIANT>, or NULL when it is not valid JSON or not an array.

    Spark's reader stops at the end of the first value, so text behind it would pass unseen.
    The body is therefore read as the first of two items: anything behind it breaks the list.
    """
    b = F.col(body) if isinstance(body, str) else body
    both = F.from_json(F.concat(F.lit("["), b, F.lit(",[]]")), "array<array<variant>>", {
        "maxStringLen": str(2**31 - 1), "allowNonNumericNumbers": "false", "allowSingleQuotes": "false"})
    return F.when(F.size(both) == 2, F.get(both, 0))


def allow_repeated_keys(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def is_object(element: Column) -> Column:
    return F.schema_of_variant(element).startswith("OBJECT")


def readable(body: str | Column = "body") -> Column:
    """True when the body is a valid JSON array whose elements are all objects."""
    arr = parsed_array(body)
    return F.coalesce(arr.isNotNull() & F.forall(arr, is_object), F.lit(False))


def record_field(element: Column, name: str, strict: bool) -> Column:
    raw = F.variant_get(element, f"$.{name}", "variant") if strict else None
    typed = "array<string>" if name in LIST_FIELDS else "string"
    value = F.try_variant_get(element, f"$.{name}", typed)
    if not strict:
        return value.alias(name)
    allowed = _LIST_TYPES if name in LIST_FIELDS else _STRING_TYPES
    kind = F.schema_of_variant(raw)
    bad = raw.isNotNull() & ~kind.isin(*allowed)
    return F.when(bad, F.raise_error(F.concat(F.lit(f"snapshot value of wrong type for {name}: "), kind))).otherwise(
        value
    ).alias(name)


def parse_records(files: DataFrame, strict: bool, fields: tuple[str, ...] = RECORD_FIELDS,
                  keep: tuple[str, ...] = ("path", "name"), any_element: bool = False) -> DataFrame:
    """One row per array element of each file's body: kept columns, seq and record fields.

    strict: malformed JSON, a non-array body, a non-object element or a value of the wrong
    type fails the job. Otherwise unreadable files yield no rows. With any_element, elements
    that are not objects count as records without fields.
    """
    allow_repeated_keys(files.sparkSession)
    if strict:
        arr = parsed_array("body")
        checked = F.when(arr.isNull(), F.raise_error(F.lit("snapshot is not a valid JSON array"))).when(
            ~F.forall(arr, is_object), F.raise_error(F.lit("snapshot element is not an object"))
        ).otherwise(arr)
        with_arr = files.select(*keep, checked.alias("arr"))
    else:
        with_arr = files.select(*keep, parsed_array("body").alias("arr"))
        if not any_element:
            with_arr = with_arr.filter(F.forall("arr", is_object))
    if strict:
        # The outer generator keeps Catalyst from inferring a size(arr) > 0 filter and pushing
        # the failing parse below the file selection; empty arrays give one NULL row, dropped here.
        elements = with_arr.select(*keep, F.posexplode_outer("arr").alias("seq", "e")).filter(F.col("seq").isNotNull())
    else:
        elements = with_arr.select(*keep, F.posexplode("arr").alias("seq", "e"))
    return elements.select(*keep, F.col("seq").cast("long"), *[record_field(F.col("e"), f, strict) for f in fields])


def read_movies(files: DataFrame, path: str) -> DataFrame:
    """Records of the snapshot at path, strictly parsed, seq being the array position."""
    one = files.filter(F.col("path") == path)
    return parse_records(one, strict=True, keep=()).select("seq", *RECORD_FIELDS)


def latest_snapshot(files: DataFrame, name: str | None = None) -> DataFrame:
    """Records of the newest (or the named) snapshot, strictly parsed, in array order."""
    fields = ("title", "genres", "rating", "year", "release_date", "source", "url", "crawl_time")
    return parse_records(newest_candidate(files, name), strict=True, fields=fields, keep=("name",))


def snapshot_status(files: DataFrame) -> DataFrame:
    """Per snapshot file: whether it is readable and, if so, its number of records."""
    allow_repeated_keys(files.sparkSession)
    parsed = snapshot_candidates(files).select("path", parsed_array("body").alias("arr"))
    ok = F.coalesce(F.col("arr").isNotNull() & F.forall("arr", is_object), F.lit(False))
    return parsed.select("path", ok.alias("ok"), F.when(ok, F.size("arr").cast("long")).alias("records"))


def element_count(body: str | Column = "body") -> Column:
    """Number of elements of a valid JSON array body, else NULL."""
    return F.size(parsed_array(body)).cast("long")


def read_all_snapshots(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every movie snapshot file, tolerantly: (records with path and seq, per-file status).

    Unreadable files appear in the status with ok = false and contribute no records.
    """
    status = snapshot_status(files)
    readable_files = snapshot_candidates(files).filter(readable("body"))
    return parse_records(readable_files, strict=False, keep=("path",)), status


def publish_snapshot(records: DataFrame, target: str) -> int:
    """Write records to target (parents created, existing data replaced), read the copy
    back and return its record count; raises if the copy holds a different count."""
    expected = records.count()
    records.write.mode("overwrite").parquet(target)
    copied = records.sparkSession.read.parquet(target).count()
    if copied != expected:
        raise RuntimeError(f"published {copied} records to {target}, expected {expected}")
    return copied
