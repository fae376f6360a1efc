"""Checks and counts over raw feed lines: kinds, redeliveries, per-batch ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("retweet", "quote", "plain", "invalid")


def scan_counts(parsed: DataFrame) -> DataFrame:
    """Lines and accepted lines per envelope kind; all kinds appear, even at 0.

    One global aggregate (combined map-side), unpivoted into one row per kind.
    """
    kind, acc = F.col("kind"), F.col("accepted")
    aggs = []
    for k in KINDS:
        aggs += [F.count_if(kind == k).alias(f"{k}_lines"), F.count_if((kind == k) & acc).alias(f"{k}_acc")]
    one = parsed.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(k).alias("kind"), F.col(f"{k}_lines").alias("lines"),
                              F.col(f"{k}_acc").alias("accepted")) for k in KINDS])
    return one.select(F.explode(rows).alias("r")).select("r.kind", "r.lines", "r.accepted")


def redeliveries(lines: DataFrame) -> DataFrame:
    """line_ids seen more than once, with their copy count and whether all copies are equal.

    Ids are counted first, so only the lines of repeated ids are compared, whole:
    all copies are equal when the smallest and the greatest (batch_id, received_at,
    value) are.
    """
    repeated = lines.groupBy("line_id").count().where("count > 1").select("line_id")
    row = F.struct("batch_id", "received_at", "value")
    return (lines.join(repeated, "line_id", "left_semi").groupBy("line_id")
            .agg(F.count(F.lit(1)).alias("copies"), (F.min(row) == F.max(row)).alias("identical")))


def batch_counts(parsed: DataFrame) -> DataFrame:
    """Per batch: lines, accepted, rejected, distinct line ids and distinct originals."""
    g = parsed.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("accepted").alias("accepted"),
        F.countDistinct("line_id").alias("distinct_line_ids"), F.countDistinct("id").alias("distinct_posts"))
    return g.select("batch_id", "lines", "accepted", (F.col("lines") - F.col("accepted")).alias("rejected"),
                    "distinct_line_ids", "distinct_posts")


def tag_heavy_hitters(events: DataFrame, share: float = 0.005, capacity: int = 4000) -> DataFrame:
    """Tags seen in at least about ``share`` of all (line, distinct tag) sightings.

    A frequent-items sketch (``approx_top_k``) with ``capacity`` counters is built
    per task and merged, so memory is fixed whatever the number of distinct tags.
    Its count error is at most about 3.5 N / capacity; tags are reported when the
    estimate reaches 75% of the threshold share, which admits every tag at the
    threshold and none below half of it.
    """
    from likecast.operators.events import event_tags
    s = event_tags(events).select("tag")
    k = max(1, int(1 / share) * 2)
    agg = s.agg(F.count(F.lit(1)).alias("n"),
                F.expr(f"approx_top_k(tag, {k}, {capacity})").alias("top"))
    rows = agg.select("n", F.explode("top").alias("t")).select(
        F.col("t.item").alias("tag"), F.col("t.count").cast("long").alias("estimated"), "n")
    return rows.where(F.col("estimated") >= F.col("n") * (0.75 * share)).select("tag", "estimated")
