"""Feed jobs: ingest, quarantine, line checks and share-event analyses.

Every function takes a SparkSession and the folder holding the dataset's
tables, reads ``feed_lines`` and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from likecast.operators import events as ev
from likecast.operators import feedstats
from likecast.operators import influence
from likecast.operators.asof import last_known
from likecast.operators.dedupe import unique_posts as dedupe_posts
from likecast.operators.threads import quote_links, threads
from likecast.sources.feed import (
    ingest_posts,
    parse_lines,
    read_feed_text,
    quarantine_lines,
    reject_reason_counts,
    reject_reasons,
)
from likecast.functions.time import seconds_between
from likecast.session import checkpointed
from likecast.sources import snapshots as sn
from likecast.sources.tables import read_table


def feed_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "feed_lines")


def parsed_feed(spark: SparkSession, base: str) -> DataFrame:
    return parse_lines(feed_lines(spark, base))


def accepted_posts(spark: SparkSession, base: str) -> DataFrame:
    """Every accepted line as the typed embedded original (redelivered rows repeat)."""
    return ingest_posts(feed_lines(spark, base))


def text_feed_posts(spark: SparkSession, path: str) -> DataFrame:
    """Every accepted line of newline-delimited text files as the typed embedded original."""
    return ingest_posts(read_feed_text(spark, path))


def rejected_lines(spark: SparkSession, base: str) -> DataFrame:
    """The feed rows ingest rejects, unchanged."""
    return quarantine_lines(feed_lines(spark, base))


def rejected_line_reasons(spark: SparkSession, base: str) -> DataFrame:
    """Each rejected feed row with the first ingest check it fails."""
    return reject_reasons(feed_lines(spark, base))


def rejected_reason_counts(spark: SparkSession, base: str) -> DataFrame:
    """How many rows and distinct lines ingest rejects for each reason."""
    return reject_reason_counts(reject_reasons(feed_lines(spark, base)))


def unique_posts(spark: SparkSession, base: str) -> DataFrame:
    """One post per id with the most likes."""
    return dedupe_posts(accepted_posts(spark, base))


def envelope_kinds(spark: SparkSession, base: str) -> DataFrame:
    return feedstats.scan_counts(parsed_feed(spark, base))


def redelivered_lines(spark: SparkSession, base: str) -> DataFrame:
    return feedstats.redeliveries(feed_lines(spark, base))


def batch_ingest_counts(spark: SparkSession, base: str) -> DataFrame:
    return feedstats.batch_counts(parsed_feed(spark, base))


def events(spark: SparkSession, base: str) -> DataFrame:
    return ev.share_events(parsed_feed(spark, base))


def share_events(spark: SparkSession, base: str) -> DataFrame:
    return events(spark, base).select(*ev.EVENT_COLUMNS)


def share_counts(spark: SparkSession, base: str) -> DataFrame:
    return ev.share_counts(events(spark, base))


def sharer_activity(spark: SparkSession, base: str) -> DataFrame:
    return ev.sharer_activity(events(spark, base))


def author_latest(spark: SparkSession, base: str) -> DataFrame:
    return ev.author_latest(events(spark, base))


def daily_distinct_approx(spark: SparkSession, base: str) -> DataFrame:
    return ev.daily_distinct(checkpointed(events(spark, base)))


def tag_daily_sightings(spark: SparkSession, base: str) -> DataFrame:
    return ev.tag_daily_sightings(events(spark, base))


def tag_trending_windows(spark: SparkSession, base: str) -> DataFrame:
    return ev.trending_windows(events(spark, base))


def sharer_sessions(spark: SparkSession, base: str) -> DataFrame:
    return ev.sharer_sessions(checkpointed(events(spark, base)))


def original_reach(spark: SparkSession, base: str) -> DataFrame:
    return ev.original_reach(events(spark, base))


def daily_original_reach(spark: SparkSession, base: str) -> DataFrame:
    """Per day, distinct sharers of each original and their combined followers."""
    return ev.daily_original_reach(events(spark, base))


def tag_heavy_hitters_approx(spark: SparkSession, base: str) -> DataFrame:
    return feedstats.tag_heavy_hitters(events(spark, base))


def account_influence(spark: SparkSession, base: str) -> DataFrame:
    """Every account's votes and its influence in the sharing network."""
    named = parsed_feed(spark, base).withColumn("author", F.struct("author.screen_name"))
    return influence.account_influence(influence.vote_counts(ev.share_events(named)))


def share_likes_asof(spark: SparkSession, base: str) -> DataFrame:
    """Every timed share with the like count that the polls had last shown for its original by then."""
    shares = share_events(spark, base).where(F.col("event_at").isNotNull()).select("line_id", "original_id", "event_at")
    polls = sn.clean(read_table(spark, base, "post_snapshots")).select(
        F.col("post_id").alias("original_id"), "captured_at", "snapshot_id", "likes")
    found = last_known(checkpointed(shares), checkpointed(polls), "original_id", "event_at", ["captured_at", "snapshot_id"])
    return found.select("line_id", "original_id", "event_at", "known.snapshot_id", "known.captured_at", "known.likes",
                        seconds_between(F.col("known.captured_at"), F.col("event_at")).alias("age_seconds"))


def quote_threads(spark: SparkSession, base: str) -> DataFrame:
    """Posts grouped into conversations by who quotes whom, so that a split can keep each one whole."""
    return threads(quote_links(feed_lines(spark, base).select("value")))
