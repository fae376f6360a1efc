"""Analyses over unique posts: rankings, per-author and per-tag summaries, likes distribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from likecast.functions.text import post_summary, utf16_length
from likecast.operators.tags import distinct_tags


def top_by(df: DataFrame, n: int, order: list, cols: list[str]) -> DataFrame:
    """The first ``n`` rows in ``order`` with ``rank`` 1..n.

    ``orderBy().limit()`` plans as a per-partition top-n followed by a merge of
    n rows per partition, so nothing but the candidates crosses the network.
    """
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *cols)


def top_posts(posts: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most liked posts, ties by id (byte order)."""
    p = posts.select("id", F.col("author.screen_name").alias("screen_name"), "likes")
    return top_by(p, n, [F.col("likes").desc(), F.col("id").asc()], ["id", "screen_name", "likes"])


def author_engagement(posts: DataFrame) -> DataFrame:
    """Posts, summed likes and mean likes per author screen name."""
    g = posts.groupBy(F.col("author.screen_name").alias("screen_name")).agg(
        F.count(F.lit(1)).alias("posts"), F.sum(F.col("likes").cast("long")).cast("long").alias("total_likes"))
    return g.withColumn("mean_likes", F.col("total_likes") / F.col("posts"))


def likes_bucket():
    """0 for 0 likes, k for 10^(k-1) <= likes < 10^k, -1 for negative likes (exact on integers)."""
    likes = F.col("likes")
    return (F.when(likes < 0, F.lit(-1)).when(likes == 0, F.lit(0))
            .otherwise(F.length(likes.cast("string")))).cast("int")


def likes_histogram(posts: DataFrame) -> DataFrame:
    return posts.groupBy(likes_bucket().alias("bucket")).agg(
        F.count(F.lit(1)).alias("posts"), F.min("likes").alias("min_likes"), F.max("likes").alias("max_likes"))


def likes_quantiles(posts: DataFrame, qs: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of likes in one pass (Greenwald-Khanna summaries merged across tasks).

    The rank error is at most n / ``accuracy``.
    """
    agg = posts.agg(F.percentile_approx("likes", list(qs), accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias("likes"))
    return agg.select(F.explode(pairs).alias("p")).select(F.col("p.q").alias("q"), F.col("p.likes").cast("int").alias("likes"))


def verified_likes(posts: DataFrame) -> DataFrame:
    return posts.groupBy(F.col("author.verified").alias("verified")).agg(
        F.count(F.lit(1)).alias("posts"), F.avg("likes").alias("mean_likes"), F.max("likes").alias("max_likes"))


def hashtags_per_post(posts: DataFrame) -> DataFrame:
    return posts.select("id", F.size("hashtags").cast("int").alias("hashtag_count"))


def tag_mean_likes(posts: DataFrame) -> DataFrame:
    """Per lower-cased tag: posts carrying it (once per post) and their mean likes."""
    t = posts.select("likes", F.explode(distinct_tags()).alias("tag"))
    return t.groupBy("tag").agg(F.count(F.lit(1)).alias("posts"), F.avg("likes").alias("mean_likes"))


def posts_preview(posts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` posts with the smallest ids, with a one-line summary of each."""
    p = posts.orderBy("id").limit(n)
    length = utf16_length(F.col("text"))
    return p.select("id", length.alias("text_length"), F.col("author.screen_name").alias("screen_name"),
                    "hashtags", "likes",
                    post_summary(F.col("id"), length, F.col("author.screen_name"), F.col("hashtags"),
                                 F.col("likes")).alias("summary"))
