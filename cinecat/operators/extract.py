"""Extraction of movie records from fetched detail pages, and of links from list pages.

Selector evaluation is the only step Spark cannot express, so one Arrow-batched Python
stage parses each page and returns raw selector texts, block HTML or hrefs. Everything
else (regular expressions, splitting, stripping, dropping blank items, filtering links,
deduplication) runs as Spark expressions after it. Pages are filtered to the relevant
ones before the Python stage, and only the columns it needs are passed in.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import urljoin

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinecat.functions import html as H
from cinecat.functions.text import clean_list, first_capture, strip_ws
from cinecat.operators.sites import SITES, SiteRules, java_regex
from cinecat.schema import EXTRACTED_FIELDS, LIST_FIELDS
from cinecat.session import python_stages

TEXT_FIELDS = ("title", "english_title", "genres", "release_date", "rating", "actors", "directors", "summary")

_RAW_SCHEMA = (
    "page_id long, url string, source string, "
    + ", ".join(f"t_{f} array<string>" for f in TEXT_FIELDS)
    + ", block string, error string"
)

_LINK_SCHEMA = (
    "page_id long, pos int, href string, url string, source string, feed string, link_prefix string, fetched_us long, error string"
)


# ---- Python stage (runs in the workers) -------------------------------------------------

#: Bytes of markup that are parsed before their results leave the worker.
GROUP_BYTES = 1 << 20


def page_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, list]]:
    """Pages as columns of Python values, a few at a time.

    A batch holds thousands of pages, and a list page has many links. In small groups, neither
    the markup nor the results of a whole batch are ever Python objects at once. Arrow keeps
    freed memory for later use, so it is told to return it.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("html")), 0).to_pylist()
        start = held = 0
        for i, size in enumerate(sizes):
            if held and held + size > GROUP_BYTES:
                yield batch.slice(start, i - start).to_pydict()
                start, held = i, 0
            held += size
        yield batch.slice(start).to_pydict()
        del batch
        pa.default_memory_pool().release_unused()


def _page_texts(html: str, rules: SiteRules, cache: dict) -> tuple[dict, str | None]:
    """Direct texts per text rule and the block's outer HTML, from one pass over the tree."""
    root = H.parse(html)
    selectors = [cache.setdefault(r.selector, H.Selector(r.selector)) for r in rules.texts]
    if rules.block:
        selectors.append(cache.setdefault(rules.block, H.Selector(rules.block)))
    found = H.select_many(root, selectors)
    texts = {rule.field: H.direct_texts(found[i]) for i, rule in enumerate(rules.texts)}
    block = H.outer_html(found[-1][0]) if rules.block and found[-1] else None
    return texts, block


def raw_extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per page: selector texts per field and the block's outer HTML, or the error raised."""
    cache: dict = {}
    schema = pa.schema(
        [("page_id", pa.int64()), ("url", pa.string()), ("source", pa.string()),
         *((f"t_{f}", pa.list_(pa.string())) for f in TEXT_FIELDS), ("block", pa.string()), ("error", pa.string())]
    )
    for cols in page_groups(batches):
        out = {name: [] for name in schema.names}
        for page_id, url, source, html in zip(cols["page_id"], cols["url"], cols["source"], cols["html"]):
            rules = SITES[source]
            try:
                texts, block = _page_texts(html, rules, cache)
                error = None
            except Exception as exc:
                texts, block, error = {}, None, f"{type(exc).__name__}: {exc}"
            out["page_id"].append(page_id)
            out["url"].append(url)
            out["source"].append(source)
            for f in TEXT_FIELDS:
                out[f"t_{f}"].append(texts.get(f))
            out["block"].append(block)
            out["error"].append(error)
        yield pa.RecordBatch.from_pydict(out, schema=schema)


def _resolved(base: str, href: str) -> tuple[str | None, str | None]:
    """The URL that href stands for, or the error that its form raises."""
    try:
        return urljoin(base, href), None
    except ValueError as exc:
        return None, f"{type(exc).__name__}: {exc}"


def raw_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per list page: every href matched by its selectors, in selector then document order,
    with its position and the URL it resolves to against the page URL. The page's source, feed,
    link prefix and fetch time pass through."""
    cache: dict = {}
    schema = pa.schema(
        [("page_id", pa.int64()), ("pos", pa.int32()), ("href", pa.string()), ("url", pa.string()),
         ("source", pa.string()), ("feed", pa.string()), ("link_prefix", pa.string()), ("fetched_us", pa.int64()), ("error", pa.string())]
    )
    for cols in page_groups(batches):
        out = {name: [] for name in schema.names}
        rows = zip(cols["page_id"], cols["url"], cols["html"], cols["link_selectors"],
                   cols["source"], cols["feed"], cols["link_prefix"], cols["fetched_us"])
        for page_id, url, html, selectors, source, feed, prefix, fetched in rows:
            try:
                root = H.parse(html)
                sels = [cache.setdefault(s, H.Selector(s)) for s in selectors or []]
                hrefs = [h for matched in H.select_many(root, sels) for h in (el.get("href") for el in matched)
                         if h is not None]
                found = [(pos, href, *_resolved(url, href)) for pos, href in enumerate(hrefs)]
            except Exception as exc:
                found = [(None, None, None, f"{type(exc).__name__}: {exc}")]
            for pos, href, resolved, error in found:
                for k, v in (("page_id", page_id), ("pos", pos), ("href", href), ("url", resolved),
                             ("source", source), ("feed", feed), ("link_prefix", prefix), ("fetched_us", fetched), ("error", error)):
                    out[k].append(v)
        yield pa.RecordBatch.from_pydict(out, schema=schema)


# ---- Spark side ---------------------------------------------------------------------------


def spread(df: DataFrame) -> DataFrame:
    """Give the Python stage at least one partition per core.

    Parsing HTML is CPU-bound Python, so tables that fit fewer splits than there are cores (or
    a small micro-batch) would leave cores idle. Larger ones arrive in many splits and are not
    reshuffled. Only the planner's size estimates are read, so no job runs for the decision.
    """
    spark = df.sparkSession
    target = spark.sparkContext.defaultParallelism
    if df.isStreaming:
        return df.repartition(target)
    tables = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    size = sum(int(tables.apply(i).stats().sizeInBytes()) for i in range(tables.size()))
    split = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    return df.repartition(target) if size < target * split else df


def site_of(url: str | Column = "url") -> Column:
    """The site whose detail-page pattern the URL matches, or NULL."""
    u = F.col(url) if isinstance(url, str) else url
    expr = None
    for rules in SITES.values():
        expr = (F.when(u.rlike(rules.detail_url), F.lit(rules.source)) if expr is None
                else expr.when(u.rlike(rules.detail_url), F.lit(rules.source)))
    return expr


def detail_pages(pages: DataFrame, sources: list[str] | None = None) -> DataFrame:
    """Successful fetches (status 200 with a body) of detail pages, tagged with their site."""
    ok = pages.filter((F.col("status") == 200) & F.col("html").isNotNull())
    tagged = ok.select("page_id", "url", "html", site_of("url").alias("source")).filter(F.col("source").isNotNull())
    if sources is not None:
        tagged = tagged.filter(F.col("source").isin(sources))
    return tagged


def raw_records(pages: DataFrame, sources: list[str] | None = None) -> DataFrame:
    """Selector texts and block HTML per detail page (one row per fetched row)."""
    python_stages(pages.sparkSession)
    selected = spread(detail_pages(pages, sources).select("page_id", "url", "source", "html"))
    return selected.mapInArrow(raw_extract, _RAW_SCHEMA)


def _finish_field(name: str) -> Column:
    """Assemble one record field from the raw stage, per the rules of the row's site."""
    expr = None
    for rules in SITES.values():
        value = None
        for t in rules.texts:
            if t.field == name:
                raw = F.col(f"t_{name}")
                if t.kind == "scalar":
                    value = strip_ws(F.coalesce(F.get(raw, 0), F.lit("")))
                elif t.kind == "list10":
                    value = clean_list(F.slice(raw, 1, 10))
                else:
                    value = clean_list(raw)
        for r in rules.regexes:
            if r.field == name:
                cap = first_capture(F.col("block"), java_regex(r))
                if r.then == "split":
                    value = clean_list(F.split(cap, "/"))
                elif r.then == "minutes":
                    value = strip_ws(F.concat(cap, F.lit("分钟")))
                else:
                    value = strip_ws(cap)
        if value is not None:
            cond = F.col("source") == rules.source
            expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    null = F.lit(None).cast("array<string>" if name in LIST_FIELDS else "string")
    return (expr.otherwise(null) if expr is not None else null).alias(name)


def finished_records(raw: DataFrame) -> DataFrame:
    """Records assembled from the raw stage's output, one row per extracted page row."""
    ok = raw.filter(F.col("error").isNull())
    cols = [F.col("page_id"), F.col("url")] + [_finish_field(f) for f in EXTRACTED_FIELDS[2:-1]] + [F.col("source")]
    return ok.select(*cols)


def extract_records(pages: DataFrame, sources: list[str] | None = None) -> DataFrame:
    """One cleaned record per distinct detail page_id of the given sites (all four by default).

    Replayed deliveries of a page are extracted like any row and collapse afterwards; this
    avoids shuffling whole page bodies just to deduplicate them.
    """
    return finished_records(raw_records(pages, sources)).distinct()


def extraction_errors(pages: DataFrame) -> DataFrame:
    """Detail pages whose extraction raised, with the error, one row per page_id."""
    return raw_records(pages).filter(F.col("error").isNotNull()).select("page_id", "url", "source", "error").distinct()


def extract_site(pages: DataFrame, source: str) -> DataFrame:
    return extract_records(pages, [source])


def link_rows(list_pages: DataFrame) -> DataFrame:
    """Every href of each list page with its position, resolved URL and the page's source,
    feed, link prefix and fetch time.

    list_pages needs page_id, url, html, link_selectors, source, feed, link_prefix and fetched_at.
    """
    python_stages(list_pages.sparkSession)
    prepared = spread(list_pages).select(
        "page_id", "url", "html", "link_selectors", "source", "feed", "link_prefix",
        F.unix_micros("fetched_at").alias("fetched_us"),
    )
    return prepared.mapInArrow(raw_links, _LINK_SCHEMA).withColumn(
        "fetched_at", F.timestamp_micros("fetched_us")
    ).drop("fetched_us")
