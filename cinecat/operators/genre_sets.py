"""Genres that often occur together, in sets of any size."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_genre_sets(records: DataFrame, one_in: int = 200) -> DataFrame:
    """Sets of two or more genres that at least one in `one_in` records has, with their lift.

    records has one list of different genres per record; records without genres count in the
    total. Sets grow from frequent ones only, in Spark's FP-growth, so no record is expanded
    into all subsets of its genres. lift compares a set's share of the records with the
    product of its members' shares: above 1, they meet more often than chance would have it.
    """
    lists = records.select(F.coalesce("genres", F.array().cast("array<string>")).alias("items"))
    total = lists.count()
    if not total:
        return records.sparkSession.createDataFrame([], "combo string, size int, records long, lift double")
    # A little lower than asked for: the exact bound is a comparison of whole numbers below.
    sets = FPGrowth(minSupport=(1 - 1e-9) / one_in).fit(lists).freqItemsets.filter(F.col("freq") * one_in >= total)
    sets = sets.select(F.sort_array("items").alias("items"), "freq")
    # A record has few genres, so few of them can be this frequent.
    single = sets.filter("size(items) = 1").select(F.col("items")[0].alias("genre"), (F.col("freq") / total).alias("share"))
    members = sets.filter("size(items) > 1").select("items", "freq", F.explode("items").alias("genre")).join(single, "genre")
    shares = members.groupBy("items", "freq").agg(F.sort_array(F.collect_list(F.struct("genre", "share"))).alias("shares"))
    chance = F.aggregate("shares.share", F.lit(1.0), lambda product, share: product * share)
    return shares.select(
        F.array_join("items", "+").alias("combo"), F.size("items").alias("size"), F.col("freq").alias("records"),
        (F.col("freq") / total / chance).alias("lift"))
