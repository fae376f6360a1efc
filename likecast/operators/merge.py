"""Upserts into a persisted keyed table that keeps the best row per key.

The table is a base version plus a short list of runs, each a Parquet folder
written once and never changed. A merge reduces the incoming rows to the best
row per key and writes them as a new run, so its cost grows with the batch, not
with the table. Every ``compact_every`` runs, a compaction folds the base and
the runs into the next base version, so a key's rows are rewritten once per
``compact_every`` merges instead of at every merge. Reading takes the best row
per key over the base and the open runs.

Keeping the best row is associative, commutative and idempotent, so re-merging
a batch, merging batches in another order, or compacting at other points does
not change what the table reads as (up to exact ties).

The list of live folders is a table of its own below the same path. Every merge
or compaction adds one row with the new list, in one file that appears as a
whole, and the newest row counts. So a table opened again, after a restart or by
another session, goes on where the last finished write left it, and a failed
write changes nothing. Folder names are never used twice. One writer at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from likecast.operators.dedupe import keep_best
from likecast.sources.tables import read_if_written


class KeptTable:
    """A table holding, per key, the row greatest in ``order``."""

    def __init__(self, spark: SparkSession, path: str, keys: list[str], order: list[str], columns: list[str],
                 compact_every: int = 8):
        if compact_every < 1:
            raise ValueError("compact_every must be at least 1")
        self.spark, self.path, self.keys, self.order, self.columns = spark, path.rstrip("/"), keys, order, columns
        self.compact_every = compact_every
        self.version, self.base, self.runs = 0, None, []
        lists = read_if_written(spark, f"{self.path}/live")
        if lists is not None:
            newest = lists.agg(F.max(F.struct("version", "base", "runs")).alias("r")).first()["r"]
            self.version, self.base, self.runs = newest["version"], newest["base"], list(newest["runs"])

    def _best(self, rows: DataFrame) -> DataFrame:
        payload = [c for c in self.columns if c not in self.keys and c not in self.order]
        return keep_best(rows.select(*self.columns), self.keys, self.order, payload).select(*self.columns)

    def _write(self, rows: DataFrame, kind: str) -> str:
        name = f"{kind}-{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.path}/{name}")
        return name

    def _list(self, base: str | None, runs: list[str]) -> None:
        row = [(self.version + 1, base, runs)]
        (self.spark.createDataFrame(row, "version long, base string, runs array<string>").coalesce(1)
         .write.mode("append").parquet(f"{self.path}/live"))
        self.version, self.base, self.runs = self.version + 1, base, runs

    def read(self) -> DataFrame | None:
        """The best row per key, or None before the first merge."""
        folders = [f"{self.path}/{name}" for name in ([self.base] if self.base else []) + self.runs]
        if not folders:
            return None
        rows = self.spark.read.parquet(*folders)
        return self._best(rows) if self.runs else rows

    def merge(self, incoming: DataFrame) -> None:
        self._list(self.base, self.runs + [self._write(self._best(incoming), "run")])
        if len(self.runs) >= self.compact_every:
            self.compact()

    def compact(self) -> None:
        """Fold the open runs into a new base version."""
        if self.runs:
            self._list(self._write(self.read(), "base"), [])
