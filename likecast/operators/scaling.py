"""Label and feature statistics, and standardisation under two presets.

compat reproduces the original job's arithmetic: statistics of every split are
divided by the training row count N (so the test split gets ``r * avg`` and a
deviation scaled by ``sqrt(r)``, ``r = n_test / N``), and the label mean is
truncated. standard uses the exact training mean and population deviation for
both splits and keeps the bias column at 1.

All statistics come from one aggregate per group; the per-group tables are
tiny (one row per split and preset), so joining them back is a broadcast whose
size is bounded by the number of groups, never by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from likecast.operators.features import FEATURES


def label_stats(df: DataFrame, label: str = "likes", by: list[str] | None = None) -> DataFrame:
    """Mean and population deviation of ``label``: one row per preset (and ``by`` group).

    compat: mean = floor(sum / N) with an exact sum, deviation around that
    mean; standard: the exact mean and population deviation. Null when N = 0.
    """
    by = by or []
    y = F.col(label)
    agg = df.groupBy(*by).agg(
        F.count(y).alias("n"),
        F.sum(y.cast("decimal(38,0)")).alias("s"),
        F.avg(y.cast("double")).alias("a"),
        F.var_pop(y.cast("double")).alias("v"),
        (F.min(y) == F.max(y)).alias("const"),
    )
    var0 = F.when(F.col("const"), F.lit(0.0)).otherwise(F.col("v"))
    # The remainder goes first: a decimal quotient is rounded, which could lift it to the next whole number.
    compat_mean = ((F.col("s") - F.pmod("s", F.col("n").cast("decimal(20,0)"))) / F.col("n")).cast("double")
    rows = F.array(
        F.struct(F.lit("compat").alias("preset"), compat_mean.alias("mean"),
                 F.sqrt(var0 + F.pow(F.col("a") - compat_mean, 2)).alias("std")),
        F.struct(F.lit("standard").alias("preset"), F.col("a").alias("mean"), F.sqrt(var0).alias("std")),
    )
    out = agg.select(*by, "n", F.explode(rows).alias("r"))
    some = F.col("n") > 0
    return out.select(*by, "r.preset", F.when(some, F.col("r.mean")).alias("mean"),
                      F.when(some, F.col("r.std")).alias("std"))


def split_moments(rows: DataFrame, group: list[str], cols: list[str] = FEATURES) -> DataFrame:
    """Per ``group`` (which includes the split): count, mean and exact population
    variance of each column, the variance forced to 0 for a constant column."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in cols:
        x = F.col(c)
        aggs += [F.avg(x).alias(f"avg_{c}"), F.var_pop(x).alias(f"var_{c}"),
                 (F.min(x) == F.max(x)).alias(f"const_{c}")]
    m = rows.groupBy(*group).agg(*aggs)
    return m.select(*group, "n", *[F.col(f"avg_{c}") for c in cols],
                    *[F.when(F.col(f"const_{c}"), F.lit(0.0)).otherwise(F.col(f"var_{c}")).alias(f"var_{c}")
                      for c in cols])


def scaling_stats(rows: DataFrame, by: list[str] | None = None, cols: list[str] = FEATURES) -> DataFrame:
    """Scaling mean and deviation per ``by``, preset and split, in wide form.

    ``rows`` carries ``preset`` and ``split``. Output columns: ``by``, preset,
    split, n (rows of the split), n_train, and ``mean_<c>``, ``std_<c>`` per column.
    """
    by = by or []
    g = by + ["preset"]
    m = split_moments(rows, g + ["split"], cols)
    w = Window.partitionBy(*g)
    m = m.withColumn("n_train", F.max(F.when(F.col("split") == "train", F.col("n"))).over(w))
    std_preset = F.col("preset") == "standard"
    outs = []
    for c in cols:
        avg, var = F.col(f"avg_{c}"), F.col(f"var_{c}")
        train_avg = F.max(F.when(F.col("split") == "train", avg)).over(w)
        train_var = F.max(F.when(F.col("split") == "train", var)).over(w)
        r = F.col("n") / F.col("n_train")
        compat_mean = r * avg
        compat_std = F.sqrt(r * (var + F.pow(avg - compat_mean, 2)))
        outs += [F.when(std_preset, train_avg).otherwise(compat_mean).alias(f"mean_{c}"),
                 F.when(std_preset, F.sqrt(train_var)).otherwise(compat_std).alias(f"std_{c}")]
    return m.select(*g, "split", "n", "n_train", *outs)


def stats_long(stats: DataFrame, by: list[str] | None = None, cols: list[str] = FEATURES) -> DataFrame:
    """One row per ``by``, preset, split and feature: ``mean`` and ``std``."""
    by = by or []
    per = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"mean_{c}").alias("mean"),
                             F.col(f"std_{c}").alias("std")) for c in cols])
    return stats.select(*by, "preset", "split", F.explode(per).alias("s")).select(
        *by, "preset", "split", "s.feature", "s.mean", "s.std")


def scaled_value(x: Column, mean: Column, std: Column) -> Column:
    """(x - mean) / std, or 0 where the deviation is 0."""
    return F.when(std != 0, (x - mean) / std).otherwise(F.lit(0.0))


def standardize(rows: DataFrame, stats: DataFrame, by: list[str] | None = None,
                cols: list[str] = FEATURES) -> DataFrame:
    """Scale every feature with its group's statistics; the label is untouched.

    In the standard preset the bias column stays 1 so it can act as intercept.
    The statistics table has one row per group, so it is broadcast.
    """
    by = by or []
    keys = by + ["preset", "split"]
    j = rows.join(F.broadcast(stats.select(*keys, "n_train",
                                           *[F.col(f"{p}_{c}") for c in cols for p in ("mean", "std")])),
                  keys, "inner")
    scaled = []
    for c in cols:
        v = scaled_value(F.col(c), F.col(f"mean_{c}"), F.col(f"std_{c}"))
        if c == "bias":
            v = F.when(F.col("preset") == "standard", F.lit(1.0)).otherwise(v)
        scaled.append(v.alias(c))
    other = [c for c in rows.columns if c not in cols and c not in keys and c != "likes"]
    return j.select(*keys, *other, *scaled, "likes", "n_train")
