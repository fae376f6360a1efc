"""Training dialogues from every participant's point of view: that speaker is the assistant, all others are named
users, and only the assistant's words are trained on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYSTEM = "system"
END = "<|end|>\n"


def _header(speaker: Column, assistant: Column) -> Column:
    name = F.replace(F.replace(speaker, F.lit("<|"), F.lit("< |")), F.lit("|>"), F.lit("| >"))
    return (F.when(speaker == assistant, F.lit("<|assistant|>\n")).when(speaker == SYSTEM, F.lit("<|system|>\n"))
            .otherwise(F.concat(F.lit("<|user name="), name, F.lit("|>\n"))))


def rotated_dialogues(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", speaker: str = "role",
                      text: str = "text", part_turns: int = 64) -> DataFrame:
    """(conversation, assistant, part, text, trained): each dialogue once per participant.

    Participants are all speakers but ``system``, whose turns stay instructions in every rendering. ``trained``
    lists the character spans [start, stop) of ``text`` that the assistant speaks, with their end marks. Long
    dialogues come in parts of ``part_turns`` turn numbers, which follow each other when joined in order, so
    no task holds a whole long dialogue.

    Turns are ordered by number, then speaker and text; a turn without a number comes first, in part -1. Rows that
    repeat another count once. A null speaker is named ``unknown``, a null text is empty, and turns without a
    conversation id form one dialogue. A dialogue with only system turns, or an empty table, gives no rows. The
    opening ``<|`` of a marker inside a text or a name is written ``< |``, and the closing ``|>`` inside a name ``| >``,
    so neither can pose as another speaker.
    """
    rows = turns.select(F.col(conversation).alias("id"), F.col(turn).alias("at"),
                        F.coalesce(F.col(speaker).cast("string"), F.lit("unknown")).alias("speaker"),
                        F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |")).alias("said")).distinct()
    part = F.coalesce(F.floor(F.col("at") / part_turns), F.lit(-1)).cast("long")
    parts = rows.groupBy("id", part.alias("part")).agg(
        F.sort_array(F.collect_list(F.struct("at", "speaker", "said"))).alias("turns"))
    speakers = (rows.where(F.col("speaker") != SYSTEM).select(F.col("id").alias("of"), F.col("speaker").alias("assistant"))
                .distinct())
    views = parts.join(speakers, F.col("id").eqNullSafe(F.col("of")))

    pieces = F.transform("turns", lambda t: F.struct(
        _header(t["speaker"], F.col("assistant")).alias("head"), F.concat(t["said"], F.lit(END)).alias("body"),
        (t["speaker"] == F.col("assistant")).alias("own")))
    sizes = F.transform("pieces", lambda p: F.length(p["head"]) + F.length(p["body"]))
    ends = F.transform("sizes", lambda _, i: F.aggregate(F.slice("sizes", 1, i + 1), F.lit(0), lambda a, x: a + x))
    spans = F.transform(F.filter(F.arrays_zip("pieces", "ends"), lambda p: p["pieces"]["own"]), lambda p: F.struct(
        (p["ends"] - F.length(p["pieces"]["body"])).alias("start"), p["ends"].alias("stop")))
    return (views.withColumn("pieces", pieces).withColumn("sizes", sizes).withColumn("ends", ends)
            .select(F.col("id").alias(conversation), "assistant", "part",
                    F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"])), "").alias("text"),
                    spans.alias("trained")))
