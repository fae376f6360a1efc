"""Ordered segmentation per key: activity sessions and runs of equal values.

Both need, for every row, the previous row of the same key in a total order.
A plain window partitioned by the key would send a key holding a third of the
rows to one task. Instead rows are split into (key, bucket) partitions, where
the bucket is a coarse time slice, so a hot key spreads over many tasks:

1. per (key, bucket): the last row's carried values, then, over the small
   per-bucket table, the last row of the previous non-empty bucket;
2. per row: the previous row inside its bucket (a window over key and bucket),
   or the previous bucket's last row for the bucket's first row;
3. a row starts a segment when ``starts(prev, cur)`` holds (or has no previous row);
4. segment numbers are the running count of starts: a prefix sum of per-bucket
   counts over the per-bucket table, plus the running count inside the bucket.

Only the per-bucket tables (one row per key and bucket) are windowed by key alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from likecast.functions.time import day_index, hour_index, micros


def segment(df: DataFrame, keys: list[str], order: list[str], bucket: Column, carry: list[str],
            starts: Callable[[Column, Column], Column], out: str = "segment") -> DataFrame:
    """Number the segments of each key's rows in ``order``; adds column ``out`` (from 1).

    ``bucket`` must not decrease along ``order`` within a key (e.g. the hour or day
    of the ordering timestamp). ``starts(prev, cur)`` receives structs of the
    ``carry`` columns of the previous and current row.
    """
    rows = df.withColumn("_bucket", bucket)
    cur = F.struct(*[F.col(c) for c in carry])
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    by_bucket = Window.partitionBy(*keys).orderBy("_bucket")

    last = rows.groupBy(*keys, "_bucket").agg(F.max_by(cur, F.struct(*[F.col(c) for c in order])).alias("_last"))
    last = last.select(*keys, "_bucket", F.lag("_last").over(by_bucket).alias("_prev_bucket_last"))

    flagged = rows.select("*", F.lag(cur).over(in_bucket).alias("_prev_row"),
                          F.row_number().over(in_bucket).alias("_rn"))
    flagged = flagged.join(last, keys + ["_bucket"], "inner")
    prev = F.when(F.col("_rn") == 1, F.col("_prev_bucket_last")).otherwise(F.col("_prev_row"))
    flagged = flagged.withColumn("_start", F.when(prev.isNull(), F.lit(True)).otherwise(starts(prev, cur)))

    counts = flagged.groupBy(*keys, "_bucket").agg(F.count_if("_start").alias("_starts"))
    before = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(*keys, "_bucket", F.coalesce(F.sum("_starts").over(before), F.lit(0)).alias("_offset"))

    numbered = flagged.join(counts, keys + ["_bucket"], "inner")
    running = F.sum(F.col("_start").cast("int")).over(in_bucket.rowsBetween(Window.unboundedPreceding, 0))
    numbered = numbered.withColumn(out, (F.col("_offset") + running).cast("int"))
    return numbered.drop("_bucket", "_prev_row", "_rn", "_prev_bucket_last", "_start", "_offset")


def value_changes(cols: list[str]) -> Callable[[Column, Column], Column]:
    """Start a segment when any of ``cols`` differs from the previous row (nulls compare equal)."""
    def starts(prev: Column, cur: Column) -> Column:
        same = F.lit(True)
        for c in cols:
            same = same & prev[c].eqNullSafe(cur[c])
        return ~same
    return starts


def gap_over(ts: str, seconds: int) -> Callable[[Column, Column], Column]:
    """Start a segment when ``ts`` is more than ``seconds`` after the previous row's."""
    def starts(prev: Column, cur: Column) -> Column:
        return (micros(cur[ts]) - micros(prev[ts])) > F.lit(seconds * 1_000_000)
    return starts


def day_bucket(ts: Column) -> Column:
    return day_index(ts)


def hour_bucket(ts: Column) -> Column:
    return hour_index(ts)


def versions(df: DataFrame, keys: list[str], ts: str, tiebreak: str, values: list[str],
             bucket: Column | None = None) -> DataFrame:
    """Type-2 history: one row per maximal run of consecutive rows equal in ``values``.

    Columns: keys, version (from 1), the values, valid_from (first row's ``ts``),
    valid_to (next version's valid_from, null for the last), polls (rows in the run).
    The next version is found by an equi-join on (keys, version + 1), which
    spreads a key with many versions across tasks.
    """
    bucket = bucket if bucket is not None else day_bucket(F.col(ts))
    seg = segment(df.select(*keys, ts, tiebreak, *values), keys, [ts, tiebreak], bucket,
                  values, value_changes(values), out="version")
    first = F.min_by(F.struct(*[F.col(v) for v in values], F.col(ts).alias("_ts")), F.struct(ts, tiebreak))
    runs = seg.groupBy(*keys, "version").agg(first.alias("_f"), F.count(F.lit(1)).alias("polls"))
    runs = runs.select(*keys, "version", *[F.col(f"_f.{v}").alias(v) for v in values],
                       F.col("_f._ts").alias("valid_from"), "polls")
    nxt = runs.select(*keys, (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    return runs.join(nxt, keys + ["version"], "left")


def max_before(df: DataFrame, order: list[str], value: str, bucket: Column, out: str = "max_before") -> DataFrame:
    """Add ``out``: the greatest ``value`` over all rows strictly before each row in ``order``.

    A global running maximum would need one task for all rows. Here each
    bucket (a coarse slice of the order, e.g. the minute of arrival) takes its
    running maximum in parallel, and the maxima of earlier buckets come from a
    prefix over the per-bucket table, which has one row per bucket. That table
    grows with the span of the order, not the row count; the join is left to
    adaptive execution, which broadcasts it only when its measured size is
    under the broadcast threshold and shuffles it otherwise.
    """
    rows = df.withColumn("_bucket", bucket)
    per = rows.groupBy("_bucket").agg(F.max(value).alias("_bmax"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    per = per.select("_bucket", F.max("_bmax").over(earlier).alias("_prior"))
    inside = Window.partitionBy("_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_inside", F.max(value).over(inside)).join(per, "_bucket", "inner")
    best = F.greatest(F.col("_prior"), F.col("_inside"))
    return rows.withColumn(out, best).drop("_bucket", "_prior", "_inside")
