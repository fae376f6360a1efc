"""String expressions used by the post operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf16_length(text: Column) -> Column:
    """Length in UTF-16 code units, as the JVM counts ``String.length``.

    Characters outside the Basic Multilingual Plane (emoji) count twice. Spark's
    ``length`` counts code points, so the UTF-16LE byte length is halved instead
    (plain 'UTF-16' would add a byte-order mark).
    """
    return (F.octet_length(F.encode(text, "UTF-16LE")) / 2).cast("int")


def fold_tag(tag: Column) -> Column:
    """Lower-case a hashtag with Unicode's locale-independent mapping.

    Spark's ``lower`` applies the root-locale case mapping, including the Greek
    final-sigma rule and the dotted capital I becoming 'i' plus a combining dot.
    """
    return F.lower(tag)


def post_summary(id_: Column, text_length: Column, screen_name: Column, hashtags: Column,
                 likes: Column) -> Column:
    """One-line post summary: ``Tweet(id, length, screen_name, [t1,t2], likes)``."""
    return F.concat(
        F.lit("Tweet("), id_, F.lit(", "), text_length.cast("string"), F.lit(", "), screen_name,
        F.lit(", ["), F.array_join(hashtags, ","), F.lit("], "), likes.cast("string"), F.lit(")"),
    )


def vector_text(values: list[Column]) -> Column:
    """A numeric vector printed as ``[a,b,c]``; each value prints so that it parses back exactly."""
    return F.concat(F.lit("["), F.concat_ws(",", *[v.cast("double").cast("string") for v in values]),
                    F.lit("]"))
