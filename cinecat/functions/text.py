"""Column expressions for cleaning and reading movie-record text.

Everything here builds Catalyst expressions, so it runs inside whole-stage
code generation on the executors; nothing calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() removes by default: U+0009-000D, U+001C-0020,
# U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F and U+3000.
# Spark's trim() removes only U+0020, so cleaning uses btrim() with this set.
WHITE_SPACE = (
    "\u0009\u000a\u000b\u000c\u000d"
    "\u001c\u001d\u001e\u001f\u0020"
    "\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Title given to records without a usable one ("unknown movie"); such records are not admitted.
PLACEHOLDER_TITLE = "未知电影"

# A rating counts as numeric only when it is ASCII digits, optionally followed by '.' and digits.
PLAIN_NUMBER = r"^[0-9]+(\.[0-9]+)?$"

# Snapshot files are named movies_<count>_items_<yyyyMMdd_HHmmss>.json.
SNAPSHOT_NAME = r"^movies_[0-9]+_items_[0-9]{8}_[0-9]{6}\.json$"
SNAPSHOT_TIME = r"_items_([0-9]{8}_[0-9]{6})\.json$"

# Fetch statuses worth retrying.
RETRYABLE_STATUSES = (408, 429, 500, 502, 503, 504, 522, 524)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL."""
    return F.btrim(col_of(c), F.lit(WHITE_SPACE))


def clean_list(c: str | Column) -> Column:
    """Strip every item, then drop NULL and empty items; order and repeats stay."""
    stripped = F.transform(col_of(c), strip_ws)
    return F.filter(stripped, lambda x: x.isNotNull() & (x != ""))


def non_null_items(c: str | Column) -> Column:
    """Drop NULL items from a list, keeping everything else as stored."""
    return F.filter(col_of(c), lambda x: x.isNotNull())


def is_filled(c: str | Column) -> Column:
    """True when a string is non-empty after stripping white space."""
    return F.coalesce(strip_ws(c) != "", F.lit(False))


def list_is_filled(c: str | Column) -> Column:
    """True when a list holds at least one item that is non-empty after stripping."""
    return F.coalesce(F.exists(col_of(c), lambda x: F.coalesce(strip_ws(x) != "", F.lit(False))), F.lit(False))


def numeric_rating(c: str | Column = "rating") -> Column:
    """The rating as a double when it is a plain decimal after stripping, else NULL.

    '8.5' and ' 8.5 ' read as 8.5 and '0' as 0.0; '', '暂无', '8.5分', '7,8', 'nan', '1e1'
    and full-width digits read as NULL.
    """
    s = strip_ws(c)
    return F.when(s.rlike(PLAIN_NUMBER), s.cast("double"))


def is_admitted_title(cleaned_title: str | Column) -> Column:
    """True for a cleaned title that is non-NULL, non-empty and not the placeholder."""
    t = col_of(cleaned_title)
    return F.coalesce((t != "") & (t != PLACEHOLDER_TITLE), F.lit(False))


def default_title(cleaned_title: str | Column) -> Column:
    """The placeholder title when the cleaned title is NULL or empty."""
    return F.coalesce(F.nullif(col_of(cleaned_title), F.lit("")), F.lit(PLACEHOLDER_TITLE))


def source_or_unknown(c: str | Column = "source") -> Column:
    return F.coalesce(col_of(c), F.lit("unknown"))


def url_host(c: str | Column = "url") -> Column:
    """The part of a URL between '://' and the next '/', '?' or the end; NULL without '://'."""
    u = col_of(c)
    return F.when(F.instr(u, "://") > 0, F.regexp_extract(u, r"://([^/?]*)", 1))


def status_class(c: str | Column = "status") -> Column:
    s = col_of(c)
    return (
        F.when(s == 200, "ok")
        .when(s.between(400, 499), "client_error")
        .when(s.between(500, 599), "server_error")
        .otherwise("other")
    )


def is_snapshot_name(c: str | Column = "name") -> Column:
    return F.coalesce(col_of(c).rlike(SNAPSHOT_NAME), F.lit(False))


def snapshot_time(c: str | Column = "name") -> Column:
    """The yyyyMMdd_HHmmss stamp in a snapshot file name, or NULL."""
    return F.nullif(F.regexp_extract(col_of(c), SNAPSHOT_TIME, 1), F.lit(""))


def film_year(year: str | Column = "year", release_date: str | Column = "release_date") -> Column:
    """A record's film year: the year field when it is four ASCII digits, else the first
    four characters of the release date when those are digits, else NULL."""
    y = strip_ws(year)
    d = F.substring(strip_ws(release_date), 1, 4)
    return F.when(y.rlike(r"^[0-9]{4}$"), y).when(d.rlike(r"^[0-9]{4}$"), d)


def first_capture(c: str | Column, pattern: str) -> Column:
    """Group 1 of the first match of a Java regex, or NULL when nothing matches.

    regexp_extract() cannot tell "no match" from an empty capture, so the first element
    of regexp_extract_all() is taken instead.
    """
    return F.get(F.regexp_extract_all(col_of(c), F.lit(pattern), F.lit(1)), 0)
