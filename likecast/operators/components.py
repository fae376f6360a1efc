"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from likecast.session import checkpointed, stored


def _stars(pairs: DataFrame) -> DataFrame:
    """Per source ``a``, the smallest id among itself and its targets ``b``; written, so that the joins
    with it can split a source that has very many links."""
    return checkpointed(pairs.groupBy("a").agg(F.min("b").alias("low"))
                        .select("a", F.least("a", "low").alias("low")))


def _finished(edges: DataFrame) -> bool:
    """Whether the links are stars: every source ``a`` has one target ``b``, and no target is a source."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("into")),
                                          F.struct(F.col("b").alias("node"), F.lit(0).alias("out"), F.lit(1).alias("into")))).alias("end"))
    nodes = ends.select("end.*").groupBy("node").agg(F.sum("out").alias("out"), F.max("into").alias("into"))
    return nodes.where("out > 1 or (out = 1 and into = 1)").count() == 0


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node that has a link to another node.

    ``component`` is the smallest node id reachable over the links. Each pass first points every larger
    neighbour of a node at the node's smallest neighbour, then points every node at its smallest smaller
    neighbour; the links end as one star per component. Null ends and links from a node to itself are
    ignored; no links give no rows.

    Links live in the shared folder between passes, as tables whose size is known. A checkpoint would keep the
    size that Spark estimated for its joins: a product that has four times the digits after every pass, and
    soon fills the driver's memory.
    """
    edges = stored(links.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
                   .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("a") != F.col("b")))
                   .distinct(), "links")
    while not _finished(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = checkpointed(both.join(_stars(both), "a").where("b > a")
                             .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        low = _stars(large)
        edges = stored(large.join(low, "a").where("b != low")
                       .select(F.col("b").alias("a"), F.col("low").alias("b"))
                       .unionByName(low.select("a", F.col("low").alias("b"))).distinct(), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
