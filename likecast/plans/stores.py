"""Persisted feed tables: the day-partitioned archive and the merged unique-posts table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from likecast.functions.time import utc_date
from likecast.operators.merge import KeptTable
from likecast.plans.feed import feed_lines
from likecast.session import checkpointed, new_run_dir
from likecast.sources.feed import AUTHOR_TYPE, POST_COLUMNS, ingest_posts, parse_lines
from likecast.sources.tables import read_table

ARCHIVE_COLUMNS = ["event_date", "line_id", "received_at", *POST_COLUMNS]
FILES_PER_FOLDER = 4
LINE_COLUMNS = ["line_id", "batch_id", "received_at", "value"]


def archive_batches(lines: DataFrame, table: str, quarantine: str) -> None:
    """Load feed batches into the archive: accepted posts by event day, rejects to quarantine.

    The archive is partitioned by event_date, then batch_id; each load replaces
    exactly the (event_date, batch_id) folders of the batches it carries
    (dynamic partition overwrite). A batch's lines share one batch_id, so
    loading batches in any order, or a batch again, yields the same table, and
    a late line lands in the folder of its event day.
    """
    parsed = checkpointed(parse_lines(lines).select(
        *LINE_COLUMNS[:-1], F.when(~F.col("accepted"), F.col("value")).alias("value"), "accepted",
        utc_date(F.col("event_at")).alias("event_date"), *POST_COLUMNS))
    acc = parsed.where("accepted").dropDuplicates(["line_id"]).select(*ARCHIVE_COLUMNS[:1], "batch_id", *ARCHIVE_COLUMNS[1:])
    # Rows of a folder meet in a few tasks, so a day's batch is a few files and not one per task.
    (acc.repartition("event_date", "batch_id", F.pmod(F.xxhash64("line_id"), F.lit(FILES_PER_FOLDER))).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("event_date", "batch_id").parquet(table))
    rej = parsed.where(~F.col("accepted")).select(*LINE_COLUMNS)
    (rej.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(quarantine))


def read_archive(spark: SparkSession, table: str) -> DataFrame:
    df = spark.read.parquet(table)
    return df.select(F.col("event_date").cast("date").alias("event_date"), "line_id", "received_at", "id", "text",
                     F.col("author").cast(AUTHOR_TYPE).alias("author"), "hashtags", "likes")


def feed_archive_by_day(spark: SparkSession, base: str) -> DataFrame:
    out = new_run_dir(spark, "feed_archive")
    archive_batches(feed_lines(spark, base), f"{out}/posts", f"{out}/quarantine")
    return read_archive(spark, f"{out}/posts")


def merge_feed_batches(lines: DataFrame, table: KeptTable, batch_ids: list[int], batches_per_merge: int = 1) -> None:
    """Merge accepted posts of the given batches into ``table`` in increasing batch_id.

    ``batches_per_merge`` consecutive batches go into one merge; the result is
    the same as merging them one by one, since the best row per key does not
    depend on how the rows are grouped.
    """
    ids = sorted(batch_ids)
    for i in range(0, len(ids), batches_per_merge):
        group = ids[i:i + batches_per_merge]
        part = lines.where(F.col("batch_id").between(group[0], group[-1]) & F.col("batch_id").isin(group))
        table.merge(ingest_posts(part).select(*POST_COLUMNS))


def posts_table(spark: SparkSession, path: str, compact_every: int = 8) -> KeptTable:
    """A unique-posts table: per id the row with most likes, ties to the greatest author, text, hashtags."""
    return KeptTable(spark, path, ["id"], ["likes", "author", "text", "hashtags"], POST_COLUMNS, compact_every)


def unique_posts_merge(spark: SparkSession, base: str, batches_per_merge: int = 24) -> DataFrame:
    lines = read_table(spark, base, "feed_lines")
    batch_ids = [r[0] for r in lines.select("batch_id").distinct().collect()]
    table = posts_table(spark, new_run_dir(spark, "unique_posts_merge"))
    merge_feed_batches(lines, table, batch_ids, batches_per_merge)
    merged = table.read()
    return ingest_posts(lines).select(*POST_COLUMNS) if merged is None else merged
