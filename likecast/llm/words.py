"""Text helpers shared by the operators: ASCII-folded words and values kept by a Python worker."""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def text_bytes(text: Column | str) -> Column:
    """A text column as UTF-8 bytes; null counts as the empty text."""
    return F.coalesce((F.col(text) if isinstance(text, str) else text).cast("binary"), F.lit(b""))


def words(text: bytes) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case and every other character as it is."""
    return text.lower().split()


def id_class(key: str, classes: int) -> Column:
    """A reproducible class 0..classes-1 of an id: the CRC-32 of its decimal text, modulo ``classes``."""
    return F.crc32(F.col(key).cast("string")) % classes


def kept_by_worker(name: str, make: Callable[[], object]) -> object:
    """A value that one Python worker process makes once and keeps for its later tasks."""
    kept = sys.__dict__.setdefault("_likecast_kept", {})
    if name not in kept:
        kept[name] = make()
    return kept[name]


def keep_batches_small(spark: SparkSession) -> None:
    """Send rows to Python workers 1,000 at a time: texts are long, and a worker holds several copies of a batch."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
