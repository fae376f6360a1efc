"""Current post state from snapshot rows arriving as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from likecast.sources import snapshots as sn
from likecast.streaming.feed import start_batches, read_epochs, write_epoch


def start_latest(snapshots: DataFrame, out: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Per batch: quarantine invalid rows, trim and collapse the rest, and write each
    post's latest row of the batch; the state table is the merge of all batches."""
    def handle(batch: DataFrame, epoch: int) -> None:
        v = sn.validate(batch).persist()
        write_epoch(v.where(~F.col("valid")).drop("valid"), f"{out}/quarantine", epoch)
        write_epoch(sn.latest(sn.clean(batch)), f"{out}/latest", epoch)
        v.unpersist()
    return start_batches(snapshots, handle, checkpoint, once)


def read_latest(spark: SparkSession, out: str) -> DataFrame | None:
    t = read_epochs(spark, f"{out}/latest", sn.LATEST_COLUMNS)
    return None if t is None else sn.latest(t.drop("epoch"))
