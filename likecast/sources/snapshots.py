"""Polled post snapshots: validation, cleaning and the latest state per post.

Snapshot rows are typed, but polls can be incomplete: any field may be null and
post ids may carry stray white space. Rows are validated field by field, the
first problem of an invalid row is named so it can be quarantined, and valid
rows that repeat another in everything but ``snapshot_id`` collapse to one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from likecast.operators.dedupe import keep_best

AUTHOR_FIELDS = ["screen_name", "followers_count", "friends_count", "listed_count", "favourites_count",
                 "statuses_count", "verified"]

SNAPSHOT_COLUMNS = ["snapshot_id", "post_id", "captured_at", "text", "author", "hashtags", "likes"]

LATEST_COLUMNS = ["post_id", "snapshot_id", "captured_at", "text", "author", "hashtags", "likes"]


def trimmed_id(col: str = "post_id"):
    """The id without leading and trailing spaces, tabs, carriage returns and line feeds."""
    return F.btrim(F.col(col), F.lit(" \t\r\n"))


def validate(snapshots: DataFrame) -> DataFrame:
    """All rows with trimmed ``post_id``, ``valid`` and ``problem`` (the first failed check)."""
    pid = trimmed_id()
    checks = [("post_id", pid.isNull() | (pid == "")), ("text", F.col("text").isNull()),
              ("author", F.col("author").isNull())]
    checks += [(f, F.col(f"author.{f}").isNull()) for f in AUTHOR_FIELDS]
    checks += [("hashtags", F.col("hashtags").isNull() | F.exists("hashtags", lambda t: t.isNull())),
               ("likes", F.col("likes").isNull())]
    problem = F.lit(None).cast("string")
    for name, failed in reversed(checks):
        problem = F.when(failed, F.lit(name)).otherwise(problem)
    out = snapshots.select(*[pid.alias("post_id") if c == "post_id" else F.col(c) for c in snapshots.columns],
                           problem.alias("problem"))
    return out.withColumn("valid", F.col("problem").isNull())


def clean(snapshots: DataFrame) -> DataFrame:
    """Valid rows, one per group of rows equal in all but snapshot_id (keeping the least id)."""
    v = validate(snapshots).where("valid")
    rest = [c for c in SNAPSHOT_COLUMNS if c != "snapshot_id"]
    return v.groupBy(*rest).agg(F.min("snapshot_id").alias("snapshot_id")).select(*SNAPSHOT_COLUMNS)


def latest(clean_rows: DataFrame) -> DataFrame:
    """The row with the latest (captured_at, snapshot_id) per post_id."""
    out = keep_best(clean_rows, ["post_id"], ["captured_at", "snapshot_id"], ["text", "author", "hashtags", "likes"])
    return out.select(*LATEST_COLUMNS)


def like_growth(clean_rows: DataFrame) -> DataFrame:
    """Per post: polls, first and last poll time, first, last and greatest likes, and the gain."""
    order = F.struct("captured_at", "snapshot_id")
    g = clean_rows.groupBy("post_id").agg(
        F.count(F.lit(1)).alias("snapshots"), F.min("captured_at").alias("first_at"),
        F.max("captured_at").alias("last_at"), F.min_by("likes", order).alias("first_likes"),
        F.max_by("likes", order).alias("last_likes"), F.max("likes").alias("max_likes"))
    return g.withColumn("gain", F.col("last_likes").cast("long") - F.col("first_likes").cast("long"))


def as_posts(clean_rows: DataFrame) -> DataFrame:
    """Snapshot rows in the post shape (id, text, author, hashtags, likes)."""
    return clean_rows.select(F.col("post_id").alias("id"), "text", "author", "hashtags", "likes")
