"""Influence of accounts in the sharing network: being shared by influential accounts counts more."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from likecast.session import checkpointed


def vote_counts(events: DataFrame) -> DataFrame:
    """(sharer, author, votes): share lines per pair of different accounts. A null sharer casts no vote."""
    author = F.col("author.screen_name")
    return (events.where(F.col("sharer").isNotNull() & (F.col("sharer") != author))
            .groupBy("sharer", author.alias("author")).agg(F.count(F.lit(1)).alias("votes")))


def account_influence(votes: DataFrame, damping: float = 0.85, error: float = 1e-9) -> DataFrame:
    """(screen_name, votes, sharers, influence) for every account that casts or receives a vote.

    An account passes ``damping`` of its influence on to the authors that it shares, by its votes; the rest, and the
    influence of accounts that share nobody, goes to all accounts alike. Influences sum to 1, and their summed error is
    at most ``error``.

    Influence that goes to all alike only scales the result. So each account starts with 1, and every pass hands on
    what the last one brought. Soon all changes shrink by one common factor, and the passes still to come are summed
    up as a geometric series.

    Passes work on numbered accounts, as names would be most of what they shuffle. After the first one, only accounts
    that are shared themselves have anything left to hand on, so the votes of all others are left out.
    """
    votes = checkpointed(votes)
    names = checkpointed(votes.select(F.explode(F.array("sharer", "author")).alias("screen_name")).distinct()
                         .withColumn("id", F.monotonically_increasing_id()))
    sharers, authors = (names.select(F.col("screen_name").alias(side), F.col("id").alias(f"{side}_id")) for side in ("sharer", "author"))
    cast = votes.groupBy("sharer").agg(F.sum("votes").alias("cast")).join(sharers, "sharer")
    shares = checkpointed(votes.join(cast, "sharer").join(authors, "author").select(
        "sharer_id", "author_id", (damping * F.col("votes") / F.col("cast")).alias("share")))
    lasting = checkpointed(shares.join(shares.select(F.col("author_id").alias("sharer_id")).distinct(), "sharer_id", "left_semi"))
    state = names.select("id", F.lit(0.0).alias("before"), F.lit(1.0).alias("change"))
    while True:
        # Added up with the state in one grouping: a join would square Spark's estimate of the state's size every time.
        brought = shares.join(state.select(F.col("id").alias("sharer_id"), "change"), "sharer_id").select(
            F.col("author_id").alias("id"), F.lit(0.0).alias("before"), F.lit(0.0).alias("change"),
            (F.col("share") * F.col("change")).alias("next"))
        step = checkpointed(state.withColumn("next", F.lit(0.0)).unionByName(brought).groupBy("id").agg(
            *[F.sum(c).alias(c) for c in ("before", "change", "next")]))
        change, following = step.agg(F.sum("change"), F.sum("next")).first()
        factor = following / change if change else 0.0
        total, uneven = step.agg(F.sum(F.col("before") + F.col("change") / (1 - factor)),
                                 F.sum(F.abs(F.col("next") - factor * F.col("change")))).first()
        if not uneven or uneven <= error * total * (1 - damping) * (1 - factor) / 2:
            break
        state = step.select("id", (F.col("before") + F.col("change")).alias("before"), F.col("next").alias("change"))
        shares = lasting
    received = votes.groupBy(F.col("author").alias("screen_name")).agg(F.sum("votes").alias("votes"), F.count(F.lit(1)).alias("sharers"))
    influence = (F.col("before") + F.col("change") / (1 - factor)) / F.lit(total)
    return step.join(names, "id").join(received, "screen_name", "left").select(
        "screen_name", F.coalesce("votes", F.lit(0)).alias("votes"), F.coalesce("sharers", F.lit(0)).alias("sharers"),
        influence.alias("influence"))
