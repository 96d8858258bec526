"""The crawl's work list as a stream that starts from saved state."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from cinecat.functions.text import RETRYABLE_STATUSES
from cinecat.operators.extract import link_rows
from cinecat.operators.links import filter_links, list_pages, successful

#: Fetches after which a link is given up: the first one and three more.
MOST_ATTEMPTS = 4
#: Comes before every page, so no page found later takes a saved link's place.
_SAVED = -(2**63)


def first_occurrence() -> StatefulProcessor:
    """The state of each URL.

    The class is local, so that Spark sends it as a whole: the process that prepares stateful
    queries need not find this package.
    """
    class FirstOccurrence(StatefulProcessor):
        """Remembers where each URL stood first, and reports URLs when they are new.

        A page that arrives late may hold an earlier occurrence under another site. That is
        reported as well, but not as new.
        """

        def init(self, handle: StatefulProcessorHandle) -> None:
            self.first = handle.getValueState("first", "page_id long, pos int")

        def handleInitialState(self, key, initialState, timerValues) -> None:
            self.first.update((_SAVED, 0))

        def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
            known = self.first.get()
            page_id, pos, source = min((r.page_id, r.pos, r.source) for r in rows)
            if known is None or (page_id, pos) < tuple(known):
                self.first.update((page_id, pos))
                yield Row(url=key[0], source=source, page_id=page_id, pos=pos, new=known is None)

        def close(self) -> None:
            pass

    return FirstOccurrence()


DISCOVERED = "url string, source string, page_id long, pos int, new boolean"


def discovered_links(pages: DataFrame, feeds: DataFrame, saved: DataFrame) -> DataFrame:
    """Links on arriving list pages that the saved state lacks, each reported as new once.

    saved has the url of every link that was queued before the stream began. It fills the
    stream's state in its first micro-batch; later, and after restarts, the state is what
    counts. Needs the RocksDB state store.
    """
    found = filter_links(link_rows(list_pages(pages, feeds)).filter("error is null")).select("url", "source", "page_id", "pos")
    return found.groupBy("url").transformWithState(
        first_occurrence(), DISCOVERED, outputMode="Append", timeMode="None", initialState=saved.select("url").groupBy("url"))


def fetch_results(pages: DataFrame) -> DataFrame:
    """What each fetch of a URL came to."""
    return pages.select("page_id", "url", F.coalesce(successful(pages), F.lit(False)).alias("ok"),
                        F.col("status").isin(*RETRYABLE_STATUSES).alias("retryable"))


def work_list(saved: DataFrame, discovered: DataFrame, fetches: DataFrame) -> DataFrame:
    """Every known link with what is left to do: queued, retry, done or failed.

    A link counts as done after one successful fetch, also one from before it was found.
    """
    found = discovered.groupBy("url").agg(F.min_by("source", F.struct("page_id", "pos")).alias("source"))
    tried = fetches.distinct().groupBy("url").agg(
        F.count("*").alias("attempts"), F.bool_or("ok").alias("ok"), F.bool_and("retryable").alias("retryable"))
    state = (
        F.when(F.col("attempts").isNull(), "queued").when(F.col("ok"), "done")
        .when(F.col("retryable") & (F.col("attempts") < MOST_ATTEMPTS), "retry").otherwise("failed"))
    return saved.select("url", "source").unionByName(found).join(tried, "url", "left").select(
        "url", "source", state.alias("state"), F.coalesce("attempts", F.lit(0)).alias("attempts"))
