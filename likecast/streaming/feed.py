"""Streaming jobs over the feed, fed by files landing in a folder.

Every job processes micro-batches with ``foreachBatch`` and writes each
batch's output under ``epoch=<batch id>`` with dynamic partition overwrite:
Spark records progress in the checkpoint, and a batch re-run after a failure
replaces its own folder instead of adding rows twice. Tables that hold
running state are read by merging their epochs (the best row per key, or a
sum of per-epoch partial counts), so late lines simply land in a later epoch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from likecast.functions.text import fold_tag
from likecast.functions.time import MICROS_PER_HOUR, from_micros, hour_start, micros
from likecast.operators.dedupe import keep_best
from likecast.operators.segments import max_before
from likecast.sources.feed import FEED_SCHEMA, POST_COLUMNS, parse_lines
from likecast.sources.tables import read_if_written

INGEST_COLUMNS = ["line_id", "received_at", *POST_COLUMNS]
LINE_COLUMNS = ["line_id", "batch_id", "received_at", "value"]


def read_feed_stream(spark: SparkSession, source: str) -> DataFrame:
    """Feed lines landing as Parquet files in ``source``; a micro-batch takes all that has landed."""
    return spark.readStream.schema(FEED_SCHEMA).parquet(source)


def write_epoch(df: DataFrame, path: str, epoch: int) -> None:
    """Replace the ``epoch=<epoch>`` folder of table ``path`` with ``df``."""
    (df.withColumn("epoch", F.lit(epoch).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(path))


def read_epochs(spark: SparkSession, path: str, columns: list[str]) -> DataFrame | None:
    table = read_if_written(spark, path)
    return None if table is None else table.select(*columns, "epoch")


def start_batches(df: DataFrame, handler, checkpoint: str, once: bool) -> StreamingQuery:
    """Hand every micro-batch to ``handler``: until the end of the landed input if ``once``, else for ever."""
    w = df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime="10 seconds")
    return w.start()


# ---------------------------------------------------------------- accepted posts and quarantine

def start_ingest(lines: DataFrame, out: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append accepted posts to ``out/posts`` and rejected lines to ``out/quarantine``."""
    def handle(batch: DataFrame, epoch: int) -> None:
        parsed = parse_lines(batch).persist()
        write_epoch(parsed.where("accepted").select(*INGEST_COLUMNS), f"{out}/posts", epoch)
        write_epoch(parsed.where(~F.col("accepted")).select(*LINE_COLUMNS), f"{out}/quarantine", epoch)
        parsed.unpersist()
    return start_batches(lines, handle, checkpoint, once)


def read_ingested(spark: SparkSession, out: str) -> DataFrame | None:
    t = read_epochs(spark, f"{out}/posts", INGEST_COLUMNS)
    return None if t is None else t.drop("epoch")


# ---------------------------------------------------------------- unique posts

def start_unique_posts(lines: DataFrame, out: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keep per id the most-liked sighting, in streaming state; write changed ids per batch.

    The aggregation state holds one row per id; in update mode each batch emits
    the ids it touched with their current best row. No watermark applies, so a
    line is never dropped for arriving late.
    """
    parsed = parse_lines(lines).where("accepted")
    best = parsed.groupBy("id").agg(F.max(F.struct("likes", "author", "text", "hashtags")).alias("b"))
    rows = best.select("id", "b.text", "b.author", "b.hashtags", "b.likes")

    def handle(batch: DataFrame, epoch: int) -> None:
        write_epoch(batch, f"{out}/unique_posts", epoch)
    w = rows.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime="10 seconds")
    return w.start()


def read_unique_posts(spark: SparkSession, out: str) -> DataFrame | None:
    t = read_epochs(spark, f"{out}/unique_posts", POST_COLUMNS)
    if t is None:
        return None
    return keep_best(t, ["id"], ["likes", "author", "text", "hashtags"]).select(*POST_COLUMNS)


# ---------------------------------------------------------------- hourly tag sightings

def distinct_lines(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Accepted lines of a streamed feed, each once, however late or in whatever delivery batch its copies come.

    Spark keeps the ids taken so far in streaming state, on disk, so a micro-batch costs its own lines and not the
    whole history.
    """
    lines.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass",
                                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    return parse_lines(lines).where("accepted").select("line_id", *columns).dropDuplicates(["line_id"])


def _timed_lines(lines: DataFrame) -> DataFrame:
    return distinct_lines(lines, ["received_at", "event_at", "kind", "hashtags"]).where("event_at is not null")


def start_tag_hourly(lines: DataFrame, out: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Per batch, partial sighting counts per (event hour, tag). Lines count once, whenever they and their copies come."""
    def handle(batch: DataFrame, epoch: int) -> None:
        tags = batch.select(hour_start(F.col("event_at")).alias("hour"),
                          F.explode(F.array_distinct(F.transform("hashtags", fold_tag))).alias("tag"))
        write_epoch(tags.groupBy("hour", "tag").agg(F.count(F.lit(1)).alias("sightings")), f"{out}/tag_hourly", epoch)
    return start_batches(_timed_lines(lines), handle, checkpoint, once)


def read_tag_hourly(spark: SparkSession, out: str) -> DataFrame | None:
    t = read_epochs(spark, f"{out}/tag_hourly", ["hour", "tag", "sightings"])
    if t is None:
        return None
    return t.groupBy("hour", "tag").agg(F.sum("sightings").cast("long").alias("sightings"))


# ---------------------------------------------------------------- watermarked hourly shares

def start_hourly_shares(lines: DataFrame, out: str, checkpoint: str, once: bool = True,
                        delay_hours: int = 24) -> StreamingQuery:
    """Count accepted share lines per event hour, dropping lines behind the watermark.

    Lines are taken in (received_at, line_id) order. The watermark of a line is
    the greatest event time among accepted lines taken before it, minus
    ``delay_hours``; a line with an earlier event time is dropped. The greatest
    event time so far is carried between batches in ``out/high``, and inside a
    batch it is a distributed prefix maximum. An hour window is written to
    ``out/final`` once, in the batch whose watermark passes its end.
    """
    delay = delay_hours * MICROS_PER_HOUR

    def handle(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        prev = read_epochs(spark, f"{out}/high", ["high"])
        carried = None
        if prev is not None:
            carried = prev.where(F.col("epoch") < epoch).agg(F.max("high")).first()[0]
        new = batch.select("line_id", "received_at", "event_at", "kind", micros(F.col("event_at")).alias("t")).persist()
        acc = max_before(new, ["received_at", "line_id"], "t", F.floor(micros(F.col("received_at")) / 60_000_000))
        high = F.greatest(F.col("max_before"), F.lit(carried).cast("long")) if carried is not None else F.col("max_before")
        kept = acc.where(high.isNull() | (F.col("t") >= high - F.lit(delay))).persist()
        counts = kept.groupBy(F.floor(F.col("t") / MICROS_PER_HOUR).alias("h")).agg(
            F.count_if(F.col("kind") == "retweet").alias("retweets"), F.count_if(F.col("kind") == "quote").alias("quotes"))
        write_epoch(counts, f"{out}/partial", epoch)
        new_high = acc.agg(F.max("t")).first()[0]
        top = max(x for x in (carried, new_high) if x is not None) if (carried, new_high) != (None, None) else None
        if top is not None:
            write_epoch(spark.createDataFrame([(int(top),)], "high BIGINT"), f"{out}/high", epoch)
            _emit_final(spark, out, epoch, carried, top, delay)
        kept.unpersist()
        new.unpersist()
    return start_batches(_timed_lines(lines), handle, checkpoint, once)


def _emit_final(spark: SparkSession, out: str, epoch: int, old_high, new_high: int, delay: int) -> None:
    """Write the totals of hour windows whose end the watermark passed in this batch."""
    parts = read_epochs(spark, f"{out}/partial", ["h", "retweets", "quotes"])
    if parts is None:
        return
    mark_new = new_high - delay
    end = (F.col("h") + 1) * MICROS_PER_HOUR
    newly = end <= F.lit(mark_new)
    if old_high is not None:
        newly = newly & (end > F.lit(old_high - delay))
    totals = parts.where(F.col("epoch") <= epoch).groupBy("h").agg(
        F.sum("retweets").alias("retweets"), F.sum("quotes").alias("quotes")).where(newly)
    done = read_epochs(spark, f"{out}/final", ["h"])  # hours that an end of input closed stay as they are
    if done is not None:
        totals = totals.join(done.where(F.col("epoch") != epoch).select("h"), "h", "left_anti")
    write_epoch(totals, f"{out}/final", epoch)


def finish_hourly_shares(spark: SparkSession, out: str) -> None:
    """At the end of input, write the windows the watermark has not closed yet."""
    parts = read_epochs(spark, f"{out}/partial", ["h", "retweets", "quotes"])
    if parts is None:
        return
    done = read_epochs(spark, f"{out}/final", ["h"])
    totals = parts.groupBy("h").agg(F.sum("retweets").alias("retweets"), F.sum("quotes").alias("quotes"))
    if done is not None:
        totals = totals.join(done.select("h"), "h", "left_anti")
    # A folder of its own for each end of input, named for the last micro-batch before it.
    last = parts.agg(F.max("epoch")).first()[0]
    write_epoch(totals, f"{out}/final", -1 - last)


def read_hourly_shares(spark: SparkSession, out: str) -> DataFrame | None:
    t = read_epochs(spark, f"{out}/final", ["h", "retweets", "quotes"])
    if t is None:
        return None
    return t.select(from_micros(F.col("h") * MICROS_PER_HOUR).alias("hour"),
                    F.col("retweets").cast("long").alias("retweets"), F.col("quotes").cast("long").alias("quotes"))
