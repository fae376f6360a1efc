"""Raw feed source: JSON-lines envelopes to typed share lines and posts.

A feed line is one JSON envelope. A share (retweet or quote) embeds the shared
original under ``retweeted_status`` or ``quoted_status``; only that embedded
original becomes a post. Ingest is strict: the line must be exactly one JSON
object, the retweet key wins by presence (a null or empty retweet rejects the
line even beside a valid quote), and every required path of the original must
have the right JSON type. Rejected lines are kept apart, never repaired.

The JSON text is parsed once per line into a VARIANT. Checks and extraction are
then cheap variant lookups, all inside Catalyst, so the scan, parse and checks
fuse into one pipelined stage with no shuffle.

Duplicate keys follow "last one wins". Spark reads that choice from the
session setting ``spark.sql.variant.allowDuplicateKeys`` whenever a plan is
analysed, including when a branch of a self-join is re-analysed later, so
:func:`parse_lines` turns it on for the session and leaves it on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from likecast.functions.json import (
    clamp_int, is_json_array, is_json_boolean, is_json_number, is_json_string, json_int, json_string,
)
from likecast.functions.time import parse_created_at

AUTHOR_TYPE = T.StructType([
    T.StructField("screen_name", T.StringType()),
    T.StructField("followers_count", T.IntegerType()),
    T.StructField("friends_count", T.IntegerType()),
    T.StructField("listed_count", T.IntegerType()),
    T.StructField("favourites_count", T.IntegerType()),
    T.StructField("statuses_count", T.IntegerType()),
    T.StructField("verified", T.BooleanType()),
])

AUTHOR_COUNTERS = ["followers_count", "friends_count", "listed_count", "favourites_count", "statuses_count"]

POST_COLUMNS = ["id", "text", "author", "hashtags", "likes"]

FEED_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("value", T.StringType()),
])

_ENVELOPE = ("struct<created_at: variant, user: variant, "
             "retweeted_status: variant, quoted_status: variant>")
_ORIGINAL = ("struct<id_str: variant, text: variant, favorite_count: variant, "
             "entities: struct<hashtags: variant>, "
             "user: struct<screen_name: variant, followers_count: variant, friends_count: variant, "
             "listed_count: variant, favourites_count: variant, statuses_count: variant, "
             "verified: variant>>")


def read_feed_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a newline-delimited text feed; each line becomes one ``value`` row."""
    return spark.read.text(path)


def last_duplicate_key_wins(spark: SparkSession) -> None:
    """Let the JSON parser keep the last of repeated keys instead of rejecting the document."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _original_checks(p: Column) -> list[tuple[str, Column]]:
    """The checks an embedded original must pass, in order, each named for what it checks."""
    tags = p["entities"]["hashtags"]
    user = p["user"]
    tag_ok = F.forall(
        F.try_variant_get(tags, "$", "array<variant>"),
        lambda t: is_json_string(F.try_variant_get(t, "$.text", "variant")),
    )
    checks = [
        ("original", p.isNotNull()),
        ("id_str", is_json_string(p["id_str"])),
        ("text", is_json_string(p["text"])),
        ("favorite_count", is_json_number(p["favorite_count"])),
        ("hashtags", is_json_array(tags)),
        ("hashtag_text", F.coalesce(tag_ok, F.lit(False))),
        ("screen_name", is_json_string(user["screen_name"])),
    ]
    checks += [(c, is_json_number(user[c])) for c in AUTHOR_COUNTERS]
    checks.append(("verified", is_json_boolean(user["verified"])))
    return checks


def _original_valid(p: Column) -> Column:
    ok = F.lit(True)
    for _, check in _original_checks(p):
        ok = ok & check
    return ok


def _parse(lines: DataFrame, value_col: str) -> tuple[DataFrame, Column]:
    """``lines`` with each line parsed once as ``_doc``, and whether a line is one whole JSON value, then ``$[0]``."""
    last_duplicate_key_wins(lines.sparkSession)
    # The parser ignores whatever follows the first complete value. So the line stands in an array before a
    # number made from the line itself: only if the line is one whole JSON value is that number the second
    # element. The explode of a one-element array stops the optimizer from copying the parse into later checks.
    end = F.xxhash64(F.col(value_col))
    framed = F.concat(F.lit("["), F.col(value_col), F.lit(","), end.cast("string"), F.lit("]"))
    parsed = lines.select("*", F.explode(F.array(F.try_parse_json(framed))).alias("_doc"))
    return parsed, F.try_variant_get("_doc", "$[1]", "bigint") == end


def whole_objects(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """The lines that are exactly one JSON object, accepted as shares or not, with it as the VARIANT ``object``."""
    parsed, whole = _parse(lines, value_col)
    found = parsed.where(whole).select(*lines.columns, F.try_variant_get("_doc", "$[0]", "variant").alias("object"))
    return found.where(F.try_variant_get("object", "$", _ENVELOPE).isNotNull())


def _decode(lines: DataFrame, value_col: str) -> DataFrame:
    """Parse each line once and add ``_env``, ``kind`` and the typed original ``_orig``."""
    parsed, whole = _parse(lines, value_col)
    env = F.when(whole, F.try_variant_get("_doc", "$[0]", _ENVELOPE))
    step = parsed.select("*", env.alias("_env")).drop("_doc")
    rt = F.col("_env.retweeted_status")
    qt = F.col("_env.quoted_status")
    kind = (F.when(F.col("_env").isNull(), F.lit("invalid"))
            .when(rt.isNotNull(), F.lit("retweet"))
            .when(qt.isNotNull(), F.lit("quote"))
            .otherwise(F.lit("plain")))
    step = step.select(
        "*",
        kind.alias("kind"),
        F.try_variant_get(F.coalesce(rt, qt), "$", _ORIGINAL).alias("_orig"),
    )
    return step


def parse_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Decode every feed line, keeping all input columns.

    Adds ``kind`` ('retweet', 'quote', 'plain' or 'invalid'), ``accepted``, the
    post columns of the embedded original (null unless accepted), and the
    envelope's ``created_at`` text, ``event_at``, ``sharer`` and ``sharer_followers``.
    A line is 'invalid' unless it is exactly one JSON object with only JSON white
    space around it; a retweet or quote is accepted only when its original is
    complete and correctly typed.
    """
    step = _decode(lines, value_col)
    p = F.col("_orig")
    accepted = F.col("kind").isin("retweet", "quote") & _original_valid(p)
    # Computed inside a one-element explode: a later filter on ``accepted`` cannot be
    # pushed below it, so the checks run once per line instead of once in the filter
    # and again in the projection.
    step = step.select("*", F.explode(F.array(accepted)).alias("accepted"))
    # Accepted originals have every path with its checked type, so their fields
    # are read without repeating the type checks.
    user = p["user"]
    author = F.struct(
        F.try_variant_get(user["screen_name"], "$", "string").alias("screen_name"),
        *[clamp_int(F.try_variant_get(user[c], "$", "double")).alias(c) for c in AUTHOR_COUNTERS],
        F.try_variant_get(user["verified"], "$", "boolean").alias("verified"),
    )
    hashtags = F.transform(
        F.try_variant_get(p["entities"]["hashtags"], "$", "array<variant>"),
        lambda t: F.try_variant_get(t, "$.text", "string"),
    )
    a = F.col("accepted")
    env_user = F.col("_env.user")
    created = json_string(F.col("_env.created_at"))
    out = step.select(
        *[c for c in lines.columns],
        "kind",
        "accepted",
        F.when(a, F.try_variant_get(p["id_str"], "$", "string")).alias("id"),
        F.when(a, F.try_variant_get(p["text"], "$", "string")).alias("text"),
        F.when(a, author).alias("author"),
        F.when(a, hashtags).alias("hashtags"),
        F.when(a, clamp_int(F.try_variant_get(p["favorite_count"], "$", "double"))).alias("likes"),
        created.alias("created_at"),
        parse_created_at(created).alias("event_at"),
        json_string(F.try_variant_get(env_user, "$.screen_name", "variant")).alias("sharer"),
        json_int(F.try_variant_get(env_user, "$.followers_count", "variant")).alias("sharer_followers"),
    )
    return out


def ingest_posts(lines: DataFrame) -> DataFrame:
    """Accepted lines as typed posts: line_id, received_at and the post columns.

    One row per accepted input row; redelivered rows give one row each.
    """
    parsed = parse_lines(lines)
    keep = [c for c in ("line_id", "received_at") if c in lines.columns]
    return parsed.where("accepted").select(*keep, *POST_COLUMNS)


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """The input rows that ingest rejects, unchanged."""
    return parse_lines(lines).where(~F.col("accepted")).select(*lines.columns)


def reject_reasons(lines: DataFrame) -> DataFrame:
    """Every rejected input row with its ``kind`` and the first ingest check it fails.

    ``reason`` is 'not_one_json_object' for an invalid line, 'no_original' for a
    plain post, else the name of the first failed check of the embedded original
    ('id_str', 'text', 'favorite_count', 'hashtags', 'hashtag_text',
    'screen_name', an author counter, or 'verified'). The checks are the ones
    ingest applies, in the same order, so the reasons cover exactly the rows
    ``quarantine_lines`` returns.
    """
    step = _decode(lines, "value")
    p = F.col("_orig")
    first_failed = F.coalesce(*[
        F.when(~F.coalesce(check, F.lit(False)), F.lit(name))
        for name, check in _original_checks(p)
    ])
    reason = (F.when(F.col("kind") == "invalid", F.lit("not_one_json_object"))
              .when(F.col("kind") == "plain", F.lit("no_original"))
              .otherwise(first_failed))
    # The one-element explode keeps the checks from being evaluated twice, once in
    # the filter and again in the projection.
    step = step.select(*lines.columns, "kind", F.explode(F.array(reason)).alias("reason"))
    return step.where(F.col("reason").isNotNull())


def reject_reason_counts(reasons: DataFrame) -> DataFrame:
    """Rejected rows and distinct rejected lines per (kind, reason)."""
    return reasons.groupBy("kind", "reason").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("line_id").alias("lines"),
    )
