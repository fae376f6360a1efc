"""Near-duplicate vectors by an epsilon grid order join: vectors are sorted by their grid cells on the leading
principal directions, and only stretches of that order that can lie close together are compared."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from likecast.operators.components import connected_components
from likecast.session import checkpointed

LEAF = 128


def _unit(vectors: list, width: int) -> np.ndarray:
    """Rows scaled to length one in double precision, without overflow for very large or small components."""
    rows = np.array([np.asarray(v, np.float64) for v in vectors]).reshape(-1, width)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def principal_directions(vectors: DataFrame, sample_rows: int, directions: int) -> np.ndarray:
    """The leading principal directions (columns) of at most ``sample_rows`` unit vectors of the commonest width.

    They only steer which vectors are sorted close together, so a bounded sample does not change any result.
    """
    rows = (vectors.select("vector").orderBy(F.xxhash64("id")).limit(sample_rows)).collect()
    if not rows:
        return np.zeros((0, 0))
    widths = [len(r["vector"]) for r in rows]
    width = max(set(widths), key=widths.count)
    sample = _unit([r["vector"] for r in rows if len(r["vector"]) == width], width)
    return np.linalg.eigh(np.cov(sample.T, bias=True).reshape(width, width))[1][:, ::-1][:, :directions]


def _project(unit: np.ndarray, axes: np.ndarray, directions: int) -> np.ndarray:
    """Coordinates on the axes, or the first components of vectors of another width; both only shrink distances."""
    found = unit @ axes if len(axes) == unit.shape[1] else unit[:, :directions]
    return np.pad(found, ((0, 0), (0, directions - found.shape[1])))


def _distant(a: np.ndarray, b: np.ndarray, reach: float) -> bool:
    """Whether the bounding boxes of two stretches lie more than ``reach`` apart."""
    gap = np.maximum(0, np.maximum(a.min(0) - b.max(0), b.min(0) - a.max(0)))
    return float(gap @ gap) > reach * reach


def _join(a: np.ndarray, b: np.ndarray, same: bool, cosine: float, reach: float, at: tuple[int, int], found: list) -> None:
    """Collect the index pairs of two sorted stretches whose cosine is high enough, halving the stretches until
    they are provably distant or small."""
    if not same and _distant(a, b, reach):
        return
    if len(a) <= LEAF and len(b) <= LEAF:
        near = a @ b.T >= cosine
        x, y = np.nonzero(np.triu(near, 1) if same else near)
        found.append((x + at[0], y + at[1]))
        return
    i, j = (len(a) + 1) // 2, (len(b) + 1) // 2
    halves_a = [(a[:i], 0), (a[i:], i)] if len(a) > LEAF else [(a, 0)]
    halves_b = [(b[:j], 0), (b[j:], j)] if len(b) > LEAF else [(b, 0)]
    for x, dx in halves_a:
        for y, dy in halves_b:
            if not (same and dx > dy):
                _join(x, y, same and dx == dy, cosine, reach, (at[0] + dx, at[1] + dy), found)


def _lowest(count: int, x: np.ndarray, y: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each of ``count`` vectors, the smallest id that it reaches over the pairs (x, y)."""
    low = ids.copy()
    while True:
        before = low.copy()
        least = np.minimum(low[x], low[y])
        np.minimum.at(low, x, least)
        np.minimum.at(low, y, least)
        if (low == before).all():
            return low


def near_duplicates(table: DataFrame, key: str = "vec_id", vector: str = "embedding", group: str = "label",
                    cosine: float = 0.98, directions: int = 6, block_rows: int = 512, sample_rows: int = 4096) -> DataFrame:
    """(key, n_links, component_id, kept) for every vector of ``table``.

    Two vectors link when their groups are equal and not null, they have the same width, and their cosine in double
    precision is at least ``cosine`` (above 0). ``n_links`` counts a vector's links, ``component_id`` is the smallest
    key it reaches, and ``kept`` marks the vectors that are that smallest key. Null and zero vectors, and those with
    null or non-finite components, link with nothing. Rows that repeat a key count as one vector; rows with a null
    key count as one that links with nothing.

    Equal vectors of a group become one point with the number of its copies, so a very common vector costs no more
    than any other.
    On unit vectors a cosine is a distance. Vectors are sorted by group and grid cells of that size, and cut into
    blocks with the box that bounds them. Blocks meet when they share or neighbour a cell of the first direction
    and their boxes are near enough. A pair of blocks gives a row per linked vector, not per link.
    """
    reach = float(np.sqrt(2 - 2 * cosine)) + 1e-9
    rows = checkpointed(table.select(F.col(key).alias("id"), F.col(vector).alias("vector"), F.col(group).cast("string").alias("grp"))
                        .dropDuplicates(["id"]))
    fine = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    named = rows.where(F.col("id").isNotNull() & F.col("grp").isNotNull() & fine)
    usable = checkpointed(named.groupBy("grp", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    axes = principal_directions(usable, sample_rows, directions)

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for width, part in frame.groupby(frame["vector"].map(len)):
                unit = _unit(part["vector"].tolist(), width)
                at = _project(unit, axes, directions)
                yield pd.DataFrame({"id": part["id"], "copies": part["copies"], "grp": part["grp"], "width": width,
                                    "cells": np.floor(at / reach).astype(np.int32).tolist(), "at": at.tolist(),
                                    "unit": [u.tobytes() for u in unit]})

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for (grp, width), part in frame.groupby(["grp", "width"], sort=False):
                for first in range(0, len(part), block_rows):
                    block = part.iloc[first:first + block_rows]
                    at = np.array(block["at"].tolist())
                    yield pd.DataFrame({"block": [int(block["id"].iloc[0])], "grp": grp, "width": width,
                                        "low": [at.min(0).tolist()], "high": [at.max(0).tolist()],
                                        "ids": [block["id"].to_numpy(np.int64).tobytes()],
                                        "copies": [block["copies"].to_numpy(np.int64).tobytes()],
                                        "vectors": [b"".join(block["unit"])]})

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            met = []
            for ids_a, copies_a, vectors_a, ids_b, copies_b, vectors_b, width, same in frame.itertuples(index=False):
                a, b = (np.frombuffer(v, np.float64).reshape(-1, width) for v in (vectors_a, vectors_b))
                ids, copies = (np.frombuffer(x if same else x + y, np.int64) for x, y in ((ids_a, ids_b), (copies_a, copies_b)))
                found = []
                _join(a, b, same, cosine, reach, (0, 0 if same else len(a)), found)
                x, y = (np.concatenate([f[i] for f in found] or [np.zeros(0, np.int64)]) for i in (0, 1))
                links = (np.bincount(x, copies[y], len(ids)) + np.bincount(y, copies[x], len(ids))).astype(np.int64)
                linked = links > 0
                met.append((ids[linked], links[linked], _lowest(len(ids), x, y, ids)[linked]))
            if met:
                every = pd.DataFrame(dict(zip(("id", "links", "low"), map(np.concatenate, zip(*met)))))
                yield every.groupby(["id", "low"], as_index=False)["links"].sum()

    order = ["grp", "width", "cells", "id"]
    placed = usable.mapInPandas(place, "id long, copies long, grp string, width int, cells array<int>, at array<double>, unit binary")
    blocks = checkpointed(placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(
        cut, "block long, grp string, width int, low array<double>, high array<double>, ids binary, copies binary, "
             "vectors binary"))
    boxes = blocks.select("block", "grp", "width", "low", "high")
    cell = lambda side: F.floor(F.col(side)[0] / reach)
    left = boxes.select("grp", "width", F.col("block").alias("a"), F.col("low").alias("low_a"), F.col("high").alias("high_a"),
                        F.explode(F.sequence(cell("low"), cell("high"))).alias("cell"))
    right = boxes.select("grp", "width", F.col("block").alias("b"), "low", "high",
                         F.explode(F.sequence(cell("low") - 1, cell("high") + 1)).alias("cell"))
    gaps = F.zip_with(F.zip_with("low_a", "high", lambda x, y: x - y), F.zip_with("low", "high_a", lambda x, y: x - y),
                      lambda x, y: F.greatest(x, y, F.lit(0.0)))
    near = F.aggregate(gaps, F.lit(0.0), lambda total, g: total + g * g) <= reach * reach
    pairs = left.join(right, ["grp", "width", "cell"]).where("a <= b").where(near).select("a", "b").distinct()
    side = lambda name, *more: blocks.select(*more, F.col("block").alias(name), F.col("ids").alias(f"ids_{name}"),
                                              F.col("copies").alias(f"copies_{name}"), F.col("vectors").alias(f"vectors_{name}"))
    tasks = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # a skewed join may be split into very many
    met = checkpointed(pairs.join(side("a", "width"), "a").join(side("b"), "b")
                       .select("ids_a", "copies_a", "vectors_a", "ids_b", "copies_b", "vectors_b", "width", (F.col("a") == F.col("b")).alias("same"))
                       .coalesce(tasks)
                       .mapInPandas(compare, "id long, links long, low long"))
    counts = met.groupBy("id").agg(F.sum("links").alias("links"))
    parts = connected_components(met, "id", "low").withColumnRenamed("node", "id")
    points = checkpointed(usable.join(counts, "id", "left").join(parts, "id", "left").select(
        "grp", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("component")))
    linked = named.join(points, ["grp", "vector"]).select("id", "links", "component")
    component = F.coalesce("component", "id")
    return (rows.select("id").join(linked, "id", "left")
            .select(F.col("id").alias(key), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                    F.coalesce(component == F.col("id"), F.lit(True)).alias("kept")))
