"""Jobs over unique posts from the feed: rankings, summaries and hashtag statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from likecast.operators import posts as po
from likecast.operators import tags as tg
from likecast.operators.split import hash_split, random_split
from likecast.plans.feed import unique_posts


def top_posts_by_likes(spark: SparkSession, base: str) -> DataFrame:
    return po.top_posts(unique_posts(spark, base), 100)


def author_engagement(spark: SparkSession, base: str) -> DataFrame:
    return po.author_engagement(unique_posts(spark, base))


def likes_histogram(spark: SparkSession, base: str) -> DataFrame:
    return po.likes_histogram(unique_posts(spark, base))


def likes_quantiles_approx(spark: SparkSession, base: str) -> DataFrame:
    return po.likes_quantiles(unique_posts(spark, base))


def verified_likes(spark: SparkSession, base: str) -> DataFrame:
    return po.verified_likes(unique_posts(spark, base))


def hashtags_per_post(spark: SparkSession, base: str) -> DataFrame:
    return po.hashtags_per_post(unique_posts(spark, base))


def tag_mean_likes(spark: SparkSession, base: str) -> DataFrame:
    return po.tag_mean_likes(unique_posts(spark, base))


def posts_preview(spark: SparkSession, base: str) -> DataFrame:
    return po.posts_preview(unique_posts(spark, base))


def tag_occurrences(spark: SparkSession, base: str) -> DataFrame:
    return tg.tag_occurrences(unique_posts(spark, base))


def tag_counts(spark: SparkSession, base: str) -> DataFrame:
    return tg.tag_counts(tag_occurrences(spark, base))


def tag_scores(spark: SparkSession, base: str) -> DataFrame:
    occ = tag_occurrences(spark, base)
    return tg.tag_scores(occ, tg.tag_counts(occ))


def top_tags(spark: SparkSession, base: str) -> DataFrame:
    return po.top_by(tag_counts(spark, base), 10, [F.col("tag_count").desc(), F.col("tag").asc()],
                     ["tag", "tag_count"])


def tag_cooccurrence(spark: SparkSession, base: str) -> DataFrame:
    return tg.cooccurrence(unique_posts(spark, base))


def posts_split(spark: SparkSession, base: str) -> DataFrame:
    return hash_split(unique_posts(spark, base)).select("id", "split")


def posts_split_random(spark: SparkSession, base: str) -> DataFrame:
    return random_split(unique_posts(spark, base).select("id"), seed=42, fraction=0.8)
