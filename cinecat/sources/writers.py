"""Writers for JSON outputs.

Spark's JSON writer leaves non-ASCII text unescaped and omits NULL fields, which is the
record format of a snapshot: an absent key stays absent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_json_lines(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write rows as JSON Lines, NULL fields left out, non-ASCII unescaped."""
    df.write.mode(mode).option("ignoreNullFields", "true").json(path)


def write_text(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a one-column string DataFrame as UTF-8 text, one value per line."""
    df.write.mode(mode).text(path)
