"""Fixed schemas of the movie-catalog tables and of extracted records.

Records hold only strings and lists of strings. NULL means "the key was absent";
an empty string means "present but empty", and the two are kept apart throughout.
"""

from __future__ import annotations

from pyspark.sql import types as T

STRING_FIELDS = (
    "title",
    "english_title",
    "release_date",
    "year",
    "rating",
    "duration",
    "summary",
    "source",
    "url",
    "crawl_time",
)
LIST_FIELDS = ("genres", "actors", "directors", "countries")

# Field order of a stored movie record (after snapshot and seq).
RECORD_FIELDS = (
    "title",
    "english_title",
    "genres",
    "release_date",
    "year",
    "rating",
    "actors",
    "directors",
    "countries",
    "duration",
    "summary",
    "source",
    "url",
    "crawl_time",
)

# The fields an extractor fills, profiled per source by field coverage.
CONTENT_FIELDS = (
    "title",
    "english_title",
    "genres",
    "release_date",
    "year",
    "rating",
    "actors",
    "directors",
    "countries",
    "duration",
    "summary",
)

# Columns of a record extracted from a detail page.
EXTRACTED_FIELDS = (
    "page_id",
    "url",
    "title",
    "english_title",
    "genres",
    "release_date",
    "year",
    "rating",
    "actors",
    "directors",
    "countries",
    "duration",
    "summary",
    "source",
)


def field_type(name: str) -> T.DataType:
    return T.ArrayType(T.StringType()) if name in LIST_FIELDS else T.StringType()


RECORD_SCHEMA = T.StructType([T.StructField(f, field_type(f)) for f in RECORD_FIELDS])

MOVIE_RECORDS_SCHEMA = T.StructType(
    [T.StructField("snapshot", T.StringType()), T.StructField("seq", T.LongType())] + list(RECORD_SCHEMA.fields)
)

EXTRACTED_SCHEMA = T.StructType(
    [T.StructField("page_id", T.LongType()), T.StructField("url", T.StringType())]
    + [T.StructField(f, field_type(f)) for f in EXTRACTED_FIELDS[2:]]
)

FETCHED_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("html", T.StringType()),
    ]
)

LIST_FEEDS_SCHEMA = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("url_template", T.StringType()),
        T.StructField("first_value", T.IntegerType()),
        T.StructField("step", T.IntegerType()),
        T.StructField("pages", T.IntegerType()),
        T.StructField("link_selectors", T.ArrayType(T.StringType())),
        T.StructField("link_prefix", T.StringType()),
    ]
)

SNAPSHOT_FILES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("modified", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

SEEN_URLS_SCHEMA = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("first_seen", T.TimestampType()),
    ]
)

EXTRACTION_LOG_SCHEMA = T.StructType(
    [
        T.StructField("extraction_id", T.LongType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("crawl_time", T.StringType()),
        T.StructField("utc_offset", T.IntegerType()),
    ]
)

TABLE_SCHEMAS = {
    "extraction_log": EXTRACTION_LOG_SCHEMA,
    "movie_records": MOVIE_RECORDS_SCHEMA,
    "fetched_pages": FETCHED_PAGES_SCHEMA,
    "list_feeds": LIST_FEEDS_SCHEMA,
    "snapshot_files": SNAPSHOT_FILES_SCHEMA,
    "seen_urls": SEEN_URLS_SCHEMA,
}
