"""Train/test splits of posts."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hash_threshold(fraction: float) -> int:
    """ceil(fraction * 2^32): the bound on the first 32 bits of the hash for 'train'."""
    return int(math.ceil(fraction * 2 ** 32))


def hash_split_column(key: Column, seed: Column, threshold: Column) -> Column:
    """'train' when the first 8 hex digits of md5('<seed>:<key>'), read as an unsigned
    integer, are below ``threshold``; else 'test'. Depends on the key alone."""
    digest = F.md5(F.concat(seed.cast("string"), F.lit(":"), key))
    prefix = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return F.when(prefix < threshold, F.lit("train")).otherwise(F.lit("test"))


def hash_split(df: DataFrame, key: str = "id", seed: int = 42, fraction: float = 0.8) -> DataFrame:
    """Add ``split`` by seeded key hash: reproducible, and adding rows never moves another row."""
    return df.withColumn("split", hash_split_column(F.col(key), F.lit(seed), F.lit(hash_threshold(fraction))))


def random_split(df: DataFrame, seed: int = 42, fraction: float = 0.8) -> DataFrame:
    """Add ``split`` at random with train probability ``fraction``.

    One uniform draw per row decides, so the sets are disjoint and complete. Draws
    depend on the data layout, so callers that reuse the split must materialise it.
    """
    return df.withColumn("split", F.when(F.rand(seed) < F.lit(fraction), F.lit("train")).otherwise(F.lit("test")))
