"""Jobs that keep their result: each writes a table below the shared folder and returns the table read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from likecast.plans import feed, model, snapshots
from likecast.session import stored
from likecast.sources.snapshots import validate


def accepted_posts(spark: SparkSession, base: str) -> DataFrame:
    return stored(feed.accepted_posts(spark, base), "accepted_posts")


def rejected_lines(spark: SparkSession, base: str) -> DataFrame:
    return stored(feed.rejected_lines(spark, base), "feed_quarantine")


def unique_posts(spark: SparkSession, base: str) -> DataFrame:
    return stored(feed.unique_posts(spark, base), "unique_posts")


def share_events(spark: SparkSession, base: str) -> DataFrame:
    return stored(feed.share_events(spark, base), "share_events")


def clean_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """The clean snapshots; the invalid ones go to a quarantine table with their first problem."""
    stored(validate(snapshots.snapshots(spark, base)).where(~F.col("valid")), "snapshot_quarantine")
    return stored(snapshots.clean_snapshots(spark, base), "clean_snapshots")


def latest_snapshots(spark: SparkSession, base: str) -> DataFrame:
    return stored(snapshots.snapshot_latest(spark, base), "latest_snapshots")


def snapshot_posts(spark: SparkSession, base: str) -> DataFrame:
    return stored(snapshots.snapshot_unique_posts(spark, base), "snapshot_posts")


def likes_history(spark: SparkSession, base: str) -> DataFrame:
    return stored(snapshots.post_likes_versions(spark, base), "likes_history")


def profile_history(spark: SparkSession, base: str) -> DataFrame:
    return stored(snapshots.author_profile_versions(spark, base), "profile_history")


def fitted_weights(spark: SparkSession, base: str) -> DataFrame:
    return stored(model.fit_weights(spark, base), "fitted_weights")


def post_predictions(spark: SparkSession, base: str) -> DataFrame:
    return stored(model.post_predictions(spark, base), "post_predictions")
