"""Keep one row per key: the best row by an ordering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from likecast.sources.feed import POST_COLUMNS


def keep_best(df: DataFrame, keys: list[str], order: list[str], payload: list[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` columns are greatest, compared left to right.

    ``payload`` columns ride along from the same row. This is a single ``max`` over a
    struct, which Spark aggregates partially on the map side, so a key holding a
    large share of the rows is reduced to one row per task before the shuffle.
    """
    payload = [c for c in (payload or []) if c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order + payload])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order + payload])


def unique_posts(posts: DataFrame, key: str = "id") -> DataFrame:
    """One post per id with the most likes; ties go to the greatest author, then text, then hashtags.

    Ids are compared exactly. Repeated rows cannot change the result.
    """
    out = keep_best(posts, [key], ["likes", "author", "text", "hashtags"])
    return out.select(F.col(key).alias("id") if key != "id" else "id", *POST_COLUMNS[1:])
