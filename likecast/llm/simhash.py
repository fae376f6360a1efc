"""Near-duplicate documents by SimHash: fingerprints that differ in few bits, found by ball hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from likecast.operators.components import connected_components
from likecast.llm.words import text_bytes, words
from likecast.session import checkpointed

HASH_SEED = 42
BLOCK = 65536


def _simhash(text: bytes, shingle: int) -> int:
    """Signed 64-bit fingerprint: a bit is 1 if more than half of the shingles' hashes set it."""
    found = words(text)
    if not found:
        return 0
    if len(found) < shingle:
        runs, n = [b" ".join(found)], 1
    else:
        runs, n = map(b" ".join, zip(*(found[i:] for i in range(shingle)))), len(found) - shingle + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(HASH_SEED)), np.uint64, n)
    counts = np.zeros(64, np.int64)
    for start in range(0, n, BLOCK):
        bits = np.unpackbits(hashes[start:start + BLOCK].astype("<u8").view(np.uint8), bitorder="little")
        counts += bits.reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<i8")[0])


def fingerprint(text: Column | str, shingle: int = 3) -> Column:
    """The SimHash of a whole text over its word shingles, as a BIGINT. A text without words has 0."""

    def sign(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([_simhash(x, shingle) for x in batch], dtype="int64")

    return F.pandas_udf(sign, "bigint")(text_bytes(text))


def _ball(radius: int) -> list[int]:
    """Masks of at most ``radius`` set bits, as signed 64-bit numbers."""
    masks = [sum(1 << b for b in bits) for k in range(radius + 1) for bits in combinations(range(64), k)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """(a, b): links that join all fingerprints within ``radius`` bits of each other.

    ``prints`` has one row per different ``fingerprint`` with an ``id``. Every fingerprint emits all its
    variants within half the radius, so two that are close enough meet at one of them. Those that meet at a
    variant are linked with the smallest id there, not with each other: at most the fingerprints of one small
    ball meet, whatever the number of documents. With an odd radius the halves differ, and the smallest id
    comes from the nearer half, which keeps every link within the radius.
    """
    near, far = radius // 2, radius - radius // 2
    spread = (prints.select("id", "fingerprint", F.explode(F.array(*map(F.lit, _ball(far)))).alias("mask"))
              .select("id", "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant"),
                      (F.bit_count("mask") <= near).alias("core")))
    first = F.min(F.when(F.col("core"), F.struct("id", "fingerprint"))).over(Window.partitionBy("variant"))
    met = spread.select("id", "fingerprint", first.alias("first"))
    return (met.where("first.id != id")
            .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("first.fingerprint"))) <= radius)
            .select(F.col("id").alias("a"), F.col("first.id").alias("b")).distinct())


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3,
                    radius: int = 2) -> DataFrame:
    """(key, fingerprint, component_id) for every row of ``docs``.

    Documents link when their fingerprints differ in at most ``radius`` bits; ``component_id`` is the smallest
    key reachable over links, a document's own key included. Null and empty texts have fingerprint 0 and link
    like any other. Repeated keys keep their rows; a row with a null key keeps its fingerprint's component.
    Further columns of ``docs`` are ignored.
    """
    signed = checkpointed(docs.select(F.col(key).alias("id"), fingerprint(text, shingle).alias("fingerprint")))
    prints = checkpointed(signed.groupBy("fingerprint").agg(F.min("id").alias("id")).where("id is not null"))
    parts = connected_components(fingerprint_links(prints, radius), "a", "b")
    named = checkpointed(prints.join(parts, prints["id"] == parts["node"], "left")
                         .select("fingerprint", F.coalesce("component", "id").alias("component_id")))
    return signed.join(named, "fingerprint", "left").select(F.col("id").alias(key), "fingerprint", "component_id")
