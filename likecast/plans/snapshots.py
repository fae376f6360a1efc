"""Snapshot jobs: validation with quarantine, cleaning, latest state, growth and histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from likecast.functions.time import utc_date
from likecast.operators.dedupe import unique_posts as dedupe_posts
from likecast.operators.merge import KeptTable
from likecast.operators.segments import versions
from likecast.session import checkpointed, new_run_dir
from likecast.sources import snapshots as sn
from likecast.sources.tables import read_table

PROFILE = ["followers_count", "friends_count", "listed_count", "favourites_count", "statuses_count", "verified"]


def snapshots(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "post_snapshots")


def clean_snapshots(spark: SparkSession, base: str) -> DataFrame:
    return sn.clean(snapshots(spark, base))


def snapshot_validate(spark: SparkSession, base: str) -> DataFrame:
    """Every row with its validity and first problem; invalid rows are also written to quarantine."""
    v = sn.validate(snapshots(spark, base))
    out = new_run_dir(spark, "snapshot_quarantine")
    v.where(~F.col("valid")).write.parquet(out)
    return v.select("snapshot_id", "post_id", "valid", "problem")


def snapshot_latest(spark: SparkSession, base: str) -> DataFrame:
    return sn.latest(clean_snapshots(spark, base))


def snapshot_like_growth(spark: SparkSession, base: str) -> DataFrame:
    return sn.like_growth(clean_snapshots(spark, base))


def snapshot_unique_posts(spark: SparkSession, base: str) -> DataFrame:
    return dedupe_posts(sn.as_posts(clean_snapshots(spark, base)))


def post_likes_versions(spark: SparkSession, base: str) -> DataFrame:
    v = versions(checkpointed(clean_snapshots(spark, base)), ["post_id"], "captured_at", "snapshot_id", ["likes"])
    return v.select("post_id", "version", "likes", "valid_from", "valid_to",
                    F.col("valid_to").isNull().alias("is_current"), "polls")


def author_profile_versions(spark: SparkSession, base: str) -> DataFrame:
    rows = checkpointed(clean_snapshots(spark, base).select(
        F.col("author.screen_name").alias("screen_name"), "captured_at", "snapshot_id",
        *[F.col(f"author.{c}").alias(c) for c in PROFILE]))
    v = versions(rows, ["screen_name"], "captured_at", "snapshot_id", PROFILE)
    return v.select("screen_name", "version", *PROFILE, "valid_from", "valid_to")


def snapshot_feed_reconcile(spark: SparkSession, base: str) -> DataFrame:
    from likecast.plans.feed import unique_posts
    feed = unique_posts(spark, base).select("id", F.col("likes").alias("feed_likes"))
    snap = sn.latest(clean_snapshots(spark, base)).select(F.col("post_id").alias("id"),
                                                          F.col("likes").alias("snapshot_likes"))
    j = feed.withColumn("_f", F.lit(True)).join(snap.withColumn("_s", F.lit(True)), "id", "full_outer")
    return j.select("id", F.coalesce("_f", F.lit(False)).alias("in_feed"),
                    F.coalesce("_s", F.lit(False)).alias("in_snapshots"), "feed_likes", "snapshot_likes",
                    (F.col("snapshot_likes").cast("long") - F.col("feed_likes").cast("long")).alias("likes_diff"))


def snapshot_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Merge clean snapshots day by day (UTC) into a current-state table keyed by post_id."""
    clean = clean_snapshots(spark, base).withColumn("_day", utc_date(F.col("captured_at")))
    out = new_run_dir(spark, "snapshot_upsert")
    staged = f"{out}/clean"
    clean.write.partitionBy("_day").parquet(staged)
    staged_df = spark.read.parquet(staged)
    days = [r[0] for r in staged_df.select("_day").distinct().orderBy("_day").collect()]
    table = KeptTable(spark, f"{out}/current", ["post_id"], ["captured_at", "snapshot_id"], sn.LATEST_COLUMNS)
    for day in days:
        table.merge(staged_df.where(F.col("_day") == F.lit(day)))
    merged = table.read()
    return sn.latest(staged_df) if merged is None else merged
