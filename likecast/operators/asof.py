"""As-of joins: give every event what was last known about its key at that moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from likecast.functions.time import hour_index


def last_known(events: DataFrame, states: DataFrame, key: str, at: str, order: list[str], out: str = "known") -> DataFrame:
    """``events`` with the struct ``out`` of ``states``: the greatest by ``order`` among those of the same ``key`` whose
    first ``order`` column, a time, is not after the event's ``at``. Null if there is none.

    Rows meet by key and hour, so a key with very many events spreads over its hours. What an hour starts with comes
    from a small table that holds one row per key and hour with states. States with a null key match nothing.
    """
    state = F.struct(*order, *[c for c in states.columns if c not in (key, *order)])
    states = states.where(F.col(key).isNotNull()).select(F.col(key).alias("_key"), F.col(order[0]).alias("_at"), state.alias("_state"))
    rows = events.select(F.struct("*").alias("_event"), F.col(key).alias("_key"), F.col(at).alias("_at")).unionByName(
        states, allowMissingColumns=True).withColumn("_hour", hour_index(F.col("_at")))
    within = Window.partitionBy("_key", "_hour").orderBy("_at", F.col("_event").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    hours = (rows.groupBy("_key", "_hour").agg(F.max("_state").alias("_last"))
             .withColumn("_start", F.max("_last").over(Window.partitionBy("_key").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)))
             .where("_start is not null").select("_key", "_hour", "_start"))
    found = rows.withColumn("_now", F.max("_state").over(within)).where("_event is not null").join(hours, ["_key", "_hour"], "left")
    return found.select("_event.*", F.coalesce("_now", "_start").alias(out))
