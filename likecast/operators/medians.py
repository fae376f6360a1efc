"""Exact medians of large groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def group_medians(rows: DataFrame, by: str, value: str, out: str = "median") -> DataFrame:
    """(by, out): the median of ``value`` per group; of an even number of rows, the mean of the middle two.

    A first pass brackets the median between two approximate quantiles. Only the few values between them are then
    counted and ranked, so no task holds a whole group. Null values don't count.
    """
    rows = rows.where(F.col(value).isNotNull()).select(by, F.col(value).cast("double").alias("_value"))
    near = rows.groupBy(by).agg(F.count("*").alias("_rows"), F.percentile_approx("_value", [0.0, 0.49, 0.51, 1.0], 10_000).alias("_near"))
    edge = lambda small, large: F.when(F.col("_rows") < 1000, F.col("_near")[small]).otherwise(F.col("_near")[large])
    placed = rows.join(near, by).where(F.col("_value") <= edge(3, 2))
    low = F.greatest("_value", edge(0, 1))
    # All that lies below the bracket counts as one value at its lower end, which never pushes the middle up.
    counted = placed.groupBy(by, "_rows", low.alias("_value")).agg(F.count("*").alias("_n"))
    summed = counted.withColumn("_upto", F.sum("_n").over(Window.partitionBy(by).orderBy("_value")))
    middle = F.array(F.floor((F.col("_rows") + 1) / 2), F.floor(F.col("_rows") / 2) + 1)
    ranked = summed.select(by, "_value", "_n", "_upto", F.explode(middle).alias("_rank"))
    return ranked.where("_rank <= _upto and _rank > _upto - _n").groupBy(by).agg(F.avg("_value").alias(out))
