"""Hashtag operators: occurrences, frequencies and per-post popularity scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from likecast.functions.text import fold_tag


def tag_occurrences(posts: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per hashtag entry (repeats kept), lower-cased into ``tag``; untagged posts give none."""
    keep = keep or ["id"]
    return posts.select(*keep, F.explode("hashtags").alias("_tag")).select(*keep, fold_tag(F.col("_tag")).alias("tag"))


def distinct_tags(tags_col: str = "hashtags"):
    """Column: the set of distinct lower-cased tags of a post, for counting a tag once per post or line."""
    return F.array_distinct(F.transform(F.col(tags_col), fold_tag))


def tag_counts(occurrences: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Occurrences per lower-cased tag (within ``by`` groups). Partial counts are combined map-side."""
    by = by or []
    return occurrences.groupBy(*by, "tag").agg(F.count(F.lit(1)).alias("tag_count"))


def tag_scores(occurrences: DataFrame, counts: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per post, the sum over its occurrences of each tag's count; untagged posts are absent.

    The join is on the tag. A tag carried by a large share of posts makes one join
    key hot; adaptive execution splits such skewed partitions (or broadcasts the
    counts when they turn out small), so no single task takes the whole tag.
    """
    by = by or []
    joined = occurrences.join(counts, by + ["tag"], "inner")
    return joined.groupBy(*by, "id").agg(F.sum("tag_count").cast("long").alias("tag_score"))


def split_tag_scores(occurrences: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Both scores of every tagged post given occurrences carrying ``split``.

    ``compat_score`` uses tag counts from the post's own split; ``standard_score``
    uses training counts for both splits (a tag absent from training adds 0).
    Counts of both splits come from one aggregate, so one join serves both scores.
    """
    by = by or []
    counts = occurrences.groupBy(*by, "tag").agg(
        F.count_if(F.col("split") == "train").alias("train_count"),
        F.count_if(F.col("split") == "test").alias("test_count"),
    )
    joined = occurrences.join(counts, by + ["tag"], "inner")
    own = F.when(F.col("split") == "train", F.col("train_count")).otherwise(F.col("test_count"))
    return joined.groupBy(*by, "id", "split").agg(
        F.sum(own).cast("long").alias("compat_score"),
        F.sum("train_count").cast("long").alias("standard_score"),
    )


def cooccurrence(posts: DataFrame) -> DataFrame:
    """Posts per unordered pair of distinct lower-cased tags found together.

    Each post emits the pairs of its own distinct tags (bounded by its tag list),
    then a partial aggregate counts them; no pair is formed across posts.
    """
    tags = posts.select(F.array_sort(distinct_tags()).alias("t")).where(F.size("t") >= 2)
    pairs = tags.select(F.explode(F.arrays_zip(F.col("t").alias("a"))).alias("x"), "t").select(
        F.col("x.a").alias("tag_a"), "t")
    pairs = pairs.select("tag_a", F.explode(F.filter("t", lambda b: b > F.col("tag_a"))).alias("tag_b"))
    return pairs.groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("posts"))
