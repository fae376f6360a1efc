"""Conversations: posts that quote one another, directly or through others."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from likecast.functions.json import json_string
from likecast.operators.components import connected_components
from likecast.session import checkpointed
from likecast.sources.feed import whole_objects

_POST = "struct<id_str: variant, retweeted_status: variant, quoted_status: variant>"


def quote_links(lines: DataFrame) -> DataFrame:
    """(quoting, quoted): the ids of every post in the feed and of the post that it quotes, null where it has none.

    A line's object is a post, and so is every object embedded in a post as shared or quoted. Each pass opens the
    posts embedded one level deeper, until there are none.
    """
    level = whole_objects(lines).select(F.try_variant_get("object", "$", _POST).alias("post"))
    links = []
    while not links or not level.isEmpty():
        embedded = F.array(F.struct(F.lit(True).alias("is_quote"), F.col("post.quoted_status").alias("value")),
                           F.struct(F.lit(False).alias("is_quote"), F.col("post.retweeted_status").alias("value")))
        level = checkpointed(level.select(json_string(F.col("post.id_str")).alias("outer_id"), F.inline(embedded))
                             .select("outer_id", "is_quote", F.try_variant_get("value", "$", _POST).alias("post"))
                             .where("post is not null"))
        links.append(level.where("is_quote").select(F.col("outer_id").alias("quoting"),
                                                    json_string(F.col("post.id_str")).alias("quoted")))
    return reduce(DataFrame.union, links)


def threads(links: DataFrame) -> DataFrame:
    """(post_id, thread_id, posts) for every post linked to another; ``thread_id`` is the thread's least id."""
    members = checkpointed(connected_components(links, "quoting", "quoted"))
    sizes = members.groupBy("component").agg(F.count("*").alias("posts"))
    return members.join(sizes, "component").select(F.col("node").alias("post_id"), F.col("component").alias("thread_id"), "posts")
