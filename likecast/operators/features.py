"""Labelled examples: the nine features of a post and its likes label."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from likecast.functions.text import utf16_length

# Feature names in model order: a constant, the text length, the hashtag score,
# the five author counters and the verified flag.
FEATURES = ["bias", "text_length", "tag_score", "followers_count", "friends_count", "listed_count",
            "favourites_count", "statuses_count", "verified"]

AUTHOR_FEATURES = ["followers_count", "friends_count", "listed_count", "favourites_count", "statuses_count"]


def post_numbers() -> list[Column]:
    """The unscaled features that a post row holds by itself, as DOUBLE columns: all but the hashtag score."""
    return [
        F.lit(1.0).alias("bias"),
        utf16_length(F.col("text")).cast("double").alias("text_length"),
        *[F.col(f"author.{c}").cast("double").alias(c) for c in AUTHOR_FEATURES],
        F.col("author.verified").cast("double").alias("verified"),
    ]


def post_features(posts: DataFrame, scores: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Join posts (with ``split``) to their tag scores and assemble examples.

    ``scores`` holds ``compat_score`` and ``standard_score`` per ``by`` + id; a
    post without a score (no tags) scores 0. The result keeps both scores so one
    table serves both presets: ``tag_score`` is the compat score, and
    ``standard_score`` rides along as a plain column. Only numbers meet the
    scores, so no text is shuffled.
    """
    by = by or []
    numbers = posts.select(*by, "id", "split", *post_numbers(), "likes")
    score = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("double")
    j = (numbers.join(scores.drop("split"), by + ["id"], "left")
         .withColumns({"tag_score": score("compat_score"), "standard_score": score("standard_score")}))
    return j.select(*by, "id", "split", *FEATURES, "standard_score", "likes")


def preset_rows(features: DataFrame, by: list[str] | None = None, presets: tuple[str, ...] = ("compat", "standard"),
                preset_col: str | None = None) -> DataFrame:
    """Give every example one row per preset with that preset's ``tag_score``.

    compat scores tags within the post's own split; standard uses training counts.
    With ``preset_col`` each row keeps only the preset named in that column.
    """
    by = by or []
    rest = [c for c in FEATURES if c != "tag_score"]
    if preset_col is not None:
        score = F.when(F.col(preset_col) == "standard", F.col("standard_score")).otherwise(F.col("tag_score"))
        return features.select(*by, F.col(preset_col).alias("preset"), "id", "split", *rest[:2],
                               score.alias("tag_score"), *rest[2:], "likes").select(
            *by, "preset", "id", "split", *FEATURES, "likes")
    choices = F.array(*[
        F.struct(F.lit(p).alias("preset"),
                 (F.col("standard_score") if p == "standard" else F.col("tag_score")).alias("score"))
        for p in presets
    ])
    out = features.select("*", F.explode(choices).alias("_p"))
    return out.select(*by, F.col("_p.preset").alias("preset"), "id", "split",
                      *[F.col("_p.score").alias(c) if c == "tag_score" else F.col(c) for c in FEATURES], "likes")
