"""The network of people who made films together, and who is central in it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from cinecat.functions.order import stored
from cinecat.session import run_dir


def central_people(films: DataFrame, damping: float = 0.85, error: float = 1e-7) -> DataFrame:
    """Rank directors and actors by weighted PageRank: person, films and score.

    Two people are linked by the number of films that have both. A score is passed on in
    proportion to these links; people who worked with nobody pass theirs on to everyone.
    Scores add up to 1, and error bounds how far each may be off, relative to itself.

    The links are never listed. What a film passes to one of its people is the total of its
    cast less that person's own part, so a round costs as much as the casts are long. The
    links are symmetric, which allows Chebyshev steps: some 40 rounds instead of over 100.
    Every round shuffles the casts, so numbers stand for films and people in them.
    """
    everyone = F.array_distinct(F.concat(*(F.coalesce(c, F.array().cast("array<string>")) for c in ("directors", "actors"))))
    numbered = films.select(F.monotonically_increasing_id().alias("film"), everyone.alias("cast"))
    casts = stored(numbered.select("film", (F.size("cast") - 1).alias("others"), F.explode("cast").alias("name")), "central-people")
    people = stored(casts.groupBy("name").agg(F.count("*").alias("films"), F.sum("others").alias("links")).select(
        F.monotonically_increasing_id().alias("person"), "*"), "central-people")
    n, alone, links = people.agg(F.count("*"), F.count_if(F.col("links") == 0), F.sum("links")).first()
    # What everyone gets, whoever they worked with: the whole score of people without links.
    base = (1 - damping) / (n - damping * alone) if n else 0.0
    scores = people.select(F.col("name").alias("person"), "films", F.lit(base).alias("score"))
    if not links:
        return scores

    shared = stored(casts.filter("others > 0").join(people, "name").select("film", "person"), "central-people")
    start = F.col("links") * ((1 - alone * base) / links)
    state = people.filter("links > 0").select("person", "links", start.alias("score"), F.lit(0.0).alias("before"))
    step, gap = 1.0, float("inf")
    # A gap of error * base everywhere bounds every score's relative error by error.
    while gap > error * base:
        part = F.col("score") / F.col("links")
        sent = shared.join(state.select("person", part.alias("part")), "person")
        got = sent.select("person", (F.sum("part").over(Window.partitionBy("film")) - F.col("part")).alias("got"))
        passed = F.lit(base) + damping * F.col("got")
        moved = state.join(got.groupBy("person").agg(F.sum("got").alias("got")), "person").select(
            "person", "links", (F.col("before") + step * (passed - F.col("before"))).alias("score"),
            F.col("score").alias("before"), passed.alias("passed"))
        seen, path = Observation(), run_dir(films.sparkSession, "central-people")
        moved.observe(seen, F.max(F.abs(F.col("passed") - F.col("before"))).alias("gap")).write.parquet(path)
        state, gap = films.sparkSession.read.schema(moved.schema).parquet(path), seen.get["gap"]
        step = 1 / (1 - damping**2 * step / (2 if step == 1 else 4))
    return people.filter("links = 0 AND name IS NOT NULL").select(F.col("name").alias("person"), "films", F.lit(base).alias("score")).union(
        people.join(state, "person").select(F.col("name").alias("person"), "films", F.col("passed").alias("score")))
