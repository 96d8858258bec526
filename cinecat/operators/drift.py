"""When a site's markup changed: lasting shifts in how often an extracted field is filled."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinecat.functions.text import is_filled, list_is_filled, source_or_unknown
from cinecat.schema import CONTENT_FIELDS, LIST_FIELDS
from cinecat.session import ship_package

#: Scores closer than this are equal, and the earliest day wins.
TIE = 1e-6


def daily_coverage(records: DataFrame) -> DataFrame:
    """Per source, field and day of crawl_time: records, and how many have the field filled."""
    flags = [(list_is_filled(f) if f in LIST_FIELDS else is_filled(f)).alias(f) for f in CONTENT_FIELDS]
    days = records.select("snapshot", "seq", source_or_unknown().alias("source"), F.substring("crawl_time", 1, 10).alias("day"), *flags).distinct()
    wide = days.groupBy("source", "day").agg(F.count("*").alias("records"), *(F.count_if(f).alias(f) for f in CONTENT_FIELDS))
    return wide.unpivot(["source", "day", "records"], list(CONTENT_FIELDS), "field", "filled")


def _log_likelihood(filled: np.ndarray, records: np.ndarray) -> np.ndarray:
    """Of so many filled among so many records, at their own rate."""
    empty = records - filled
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.nan_to_num(filled * np.log(filled / records)) + np.nan_to_num(empty * np.log(empty / records))


def stretches(records: np.ndarray, filled: np.ndarray, min_score: float) -> Iterator[tuple[int, int]]:
    """Cut a series where two rates explain it better than one; yields (first, last + 1) in order."""
    totals, hits = (np.concatenate([[0], np.cumsum(x)]).astype(float) for x in (records, filled))
    todo = [(0, len(records))]
    while todo:
        start, end = todo.pop()
        cuts = np.arange(start + 1, end)
        gains = 2 * (
            _log_likelihood(hits[cuts] - hits[start], totals[cuts] - totals[start])
            + _log_likelihood(hits[end] - hits[cuts], totals[end] - totals[cuts])
            - _log_likelihood(hits[end] - hits[start], totals[end] - totals[start]))
        if len(cuts) and gains.max() >= min_score:
            cut = int(cuts[np.argmax(gains > gains.max() - TIE)])
            todo += [(cut, end), (start, cut)]
        else:
            yield start, end


def extraction_drift(records: DataFrame, min_score: float = 25.0) -> DataFrame:
    """Stretches of days in which a source filled a field at one steady rate.

    A field that a markup change broke, or a new selector restored, has a stretch before and
    one after it; a steady one has a single row. The score of a cut is the likelihood ratio
    of two rates against one, so small days and chance swings don't cut. Spark counts the
    days; what is cut is one row per day, however many records there are.
    """
    ship_package(records.sparkSession)

    def cut(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("day")
        runs = list(stretches(series["records"].to_numpy(), series["filled"].to_numpy(), min_score))
        parts = [series.iloc[start:end] for start, end in runs]
        return pd.DataFrame({
            "source": series["source"].iloc[0], "field": series["field"].iloc[0],
            "first_day": [p["day"].iloc[0] for p in parts], "last_day": [p["day"].iloc[-1] for p in parts],
            "records": [p["records"].sum() for p in parts], "filled": [p["filled"].sum() for p in parts]})

    return daily_coverage(records).groupBy("source", "field").applyInPandas(
        cut, "source string, field string, first_day string, last_day string, records long, filled long")
