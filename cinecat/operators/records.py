"""Record-level operators: distinct records, cleaning, titles, admission and the cap.

A stored record is identified by (snapshot, seq); rows sharing that key are identical
copies. Deduplicating on the projected columns with distinct() keeps the aggregate
hash-based (every column is a grouping key, no buffers), and projecting first means only
the columns a query needs are read and shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinecat.functions.text import (
    PLACEHOLDER_TITLE,
    clean_list,
    default_title as default_title_expr,
    is_admitted_title,
    strip_ws,
)
from cinecat.schema import RECORD_FIELDS


def distinct_records(records: DataFrame, *cols: str) -> DataFrame:
    """One row per (snapshot, seq) with the given columns; identical copies collapse."""
    keep = ["snapshot", "seq"] + [c for c in cols if c not in ("snapshot", "seq")]
    return records.select(*keep).distinct()


def clean_columns(df: DataFrame, skip: tuple[str, ...] = ("snapshot",)) -> DataFrame:
    """Strip white space from every string column and list item, dropping blank items.

    Columns that are neither strings nor lists of strings pass through, as do those in skip.
    """
    out = []
    for field in df.schema.fields:
        name = field.name
        type_name = field.dataType.simpleString()
        if name in skip:
            out.append(F.col(name))
        elif type_name == "string":
            out.append(strip_ws(name).alias(name))
        elif type_name == "array<string>":
            out.append(clean_list(name).alias(name))
        else:
            out.append(F.col(name))
    return df.select(*out)


def clean_movies(records: DataFrame) -> DataFrame:
    """Distinct records with strings stripped and blank list items dropped; nothing else changes."""
    return clean_columns(distinct_records(records, *RECORD_FIELDS))


def default_title(records: DataFrame) -> DataFrame:
    """Cleaned title per record, with the placeholder title where it is NULL or empty."""
    return distinct_records(records, "title").select(
        "snapshot", "seq", default_title_expr(strip_ws("title")).alias("title")
    )


def admit(cleaned: DataFrame, title: str = "title") -> DataFrame:
    """Keep cleaned records whose title is real; no deduplication by title or URL."""
    return cleaned.filter(is_admitted_title(title))


def admit_movies(records: DataFrame) -> DataFrame:
    """Cleaned records admitted to the catalog."""
    return admit(clean_movies(records))


def rejection_reason(raw_title: str | Column = "title") -> Column:
    """Why admission drops a record, or NULL when it is admitted."""
    raw = F.col(raw_title) if isinstance(raw_title, str) else raw_title
    cleaned = strip_ws(raw)
    return (
        F.when(raw.isNull(), "missing_title")
        .when(cleaned == "", "blank_title")
        .when(cleaned == PLACEHOLDER_TITLE, "placeholder_title")
    )


def rejected_records(records: DataFrame) -> DataFrame:
    """Records admission drops, with the stored title and the reason."""
    return (
        distinct_records(records, "url", "title")
        .select("snapshot", "seq", "url", F.col("title").alias("raw_title"), rejection_reason("title").alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


#: Positions of a snapshot that one task cuts in cap_movies.
SEQ_RANGE = 1 << 17


def cap_movies(records: DataFrame, n: int = 2000) -> DataFrame:
    """Within each snapshot, the n admitted records with the smallest seq.

    The cut is made within ranges of seq first, so a snapshot holding a large share of all
    rows is sorted by many tasks, and only the first n of each range meet in one.
    """
    admitted = distinct_records(records, "title").select("snapshot", "seq", strip_ws("title").alias("title"))
    admitted = admitted.filter(is_admitted_title("title"))
    in_range = Window.partitionBy("snapshot", F.floor(F.col("seq") / SEQ_RANGE)).orderBy("seq")
    in_snapshot = Window.partitionBy("snapshot").orderBy("seq")
    for window in (in_range, in_snapshot):
        admitted = admitted.withColumn("_rn", F.row_number().over(window)).filter(F.col("_rn") <= n).drop("_rn")
    return admitted
