"""Model selection and evaluation jobs: penalties by cross-validation, weekly retraining, and a non-linear model."""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from likecast.functions.time import MICROS_PER_DAY, day_index, from_micros
from likecast.operators import regression as rg
from likecast.operators.features import FEATURES, preset_rows
from likecast.operators.medians import group_medians
from likecast.operators.scaling import scaling_stats, standardize
from likecast.plans.feed import accepted_posts, unique_posts
from likecast.plans.model import default_features, scaled_presets, split_features
from likecast.session import checkpointed, new_run_dir, stored

PENALTIES = (0.0, 0.001, 0.01, 0.1, 1.0, 10.0)
FOLDS = 5


# ---------------------------------------------------------------- penalised weights

def ridge_weights(m: rg.Moments, penalty: float) -> np.ndarray:
    """Weights that minimise the mean squared error plus ``penalty`` times the squared weights, without the constant's."""
    if not m.n:
        return np.zeros(len(m.b))
    shrink = penalty * np.diag([f != "bias" for f in FEATURES])
    return np.linalg.pinv(m.G / m.n + shrink, rcond=1e-12, hermitian=True) @ m.b / m.n


def _sum(parts: list[rg.Moments]) -> rg.Moments:
    zero = rg.Moments(0, np.zeros((len(FEATURES),) * 2), np.zeros(len(FEATURES)), 0.0)
    return rg.Moments(*[sum((getattr(p, f) for p in parts), getattr(zero, f)) for f in ("n", "G", "b", "c")])


def cross_validate(folds: list[rg.Moments], test: rg.Moments, penalties: tuple[float, ...]) -> list[tuple]:
    """(penalty, cv_rmse, test_rmse, chosen) per penalty, from the sums of every fold of the training posts."""
    every, rows = _sum(folds), []
    for penalty in penalties:
        squares = sum(fold.sse(ridge_weights(_sum(folds[:i] + folds[i + 1:]), penalty)) for i, fold in enumerate(folds))
        rows.append((penalty, float(np.sqrt(squares / every.n)) if every.n else None,
                     float(np.sqrt(test.sse(ridge_weights(every, penalty)) / test.n)) if test.n else None))
    best = min(rows, key=lambda r: (r[1] or 0.0, r[0]))[0]
    return [(*r, r[0] == best) for r in rows]


def ridge_cross_validation(spark: SparkSession, base: str) -> DataFrame:
    """How well every penalty predicts held-out folds and test posts; the weights of the best one are kept as a table.

    One aggregate sums up each fold, and every penalty is fitted from those sums.
    """
    fold = F.conv(F.substring(F.md5(F.concat(F.lit("fold:"), "id")), 1, 8), 16, 10).cast("long") % FOLDS
    scaled = scaled_presets(default_features(checkpointed(unique_posts(spark, base))), presets=("standard",))
    parts = scaled.withColumn("fold", F.when(F.col("split") == "train", fold).otherwise(-1))
    sums = {r["fold"]: rg.Moments.from_row(r, len(FEATURES)) for r in rg.moments(parts, FEATURES, by=["fold"]).collect()}
    folds = [sums.get(i, _sum([])) for i in range(FOLDS)]
    rows = cross_validate(folds, sums.get(-1, _sum([])), PENALTIES)
    weights = ridge_weights(_sum(folds), next(r[0] for r in rows if r[3]))
    stored(spark.createDataFrame([(i, f, float(w)) for i, (f, w) in enumerate(zip(FEATURES, weights))],
                                 "position int, feature string, weight double"), "ridge_weights")
    return spark.createDataFrame(rows, "penalty double, cv_rmse double, test_rmse double, chosen boolean")


# ---------------------------------------------------------------- weekly retraining

def weekly_examples(posts: DataFrame) -> DataFrame:
    """Posts as known at every Monday: (cutoff, split, id, text, author, hashtags, likes).

    ``train`` holds for each post received before the cutoff its most-liked sighting so far; ``test`` the posts first
    received in the week from the cutoff on, with that week's best sighting. Cutoffs are the Mondays (UTC) after the
    first sighting and up to the last. Sightings are reduced to one per post and week first, so no week reads the
    whole feed again.
    """
    week = F.floor((day_index(F.col("received_at")) - 4) / 7)  # 1970-01-05 was a Monday
    best = F.max(F.struct("likes", "author", "text", "hashtags")).alias("best")
    weekly = checkpointed(posts.groupBy("id", week.alias("week")).agg(best))
    first, last = weekly.agg(F.min("week"), F.max("week")).first()
    by_week = Window.partitionBy("id").orderBy("week")
    known = weekly.select("id", "week", "best", F.max("best").over(by_week).alias("so_far"), F.lead("week").over(by_week).alias("next"),
                          F.row_number().over(by_week).alias("nth"))
    until = F.coalesce("next", F.lit(last))
    train = (known.where(F.col("week") < until)
             .select("id", F.explode(F.sequence(F.col("week") + 1, until)).alias("week"), F.lit("train").alias("split"), F.col("so_far").alias("best")))
    test = known.where((F.col("nth") == 1) & (F.col("week") > F.lit(first))).select("id", "week", F.lit("test").alias("split"), "best")
    return train.unionByName(test).select(from_micros((F.col("week") * 7 + 4) * MICROS_PER_DAY).alias("cutoff"), "split", "id",
                                          "best.text", "best.author", "best.hashtags", "best.likes")


def backtest(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fit a model per ``cutoff`` on its training rows and judge it on its test rows: (weights, report)."""
    spark = examples.sparkSession
    rows = preset_rows(split_features(checkpointed(examples), by=["cutoff"]), by=["cutoff"], presets=("standard",))
    rows = checkpointed(rows)
    scaled = standardize(rows, scaling_stats(rows, by=["cutoff"]), by=["cutoff"])
    fitted = []
    for r in rg.moments(scaled.where("split = 'train'"), FEATURES, by=["cutoff"]).collect():  # a row per week
        m = rg.Moments.from_row(r, len(FEATURES))
        fitted.append((r["cutoff"], m.n, float(m.b[0] / m.n), rg.least_squares(m).tolist()))
    models = spark.createDataFrame(fitted, "cutoff timestamp_ntz, train_posts long, mean_likes double, weights array<double>")
    value = rg.prediction({f: F.col("weights")[i] for i, f in enumerate(FEATURES)})
    errors = checkpointed(scaled.where("split = 'test'").join(models, "cutoff").select(
        "cutoff", (value - F.col("likes")).alias("error"), (F.col("mean_likes") - F.col("likes")).alias("plain")))
    rmse = lambda c: F.sqrt(F.avg(F.col(c) * F.col(c)))
    tested = errors.groupBy("cutoff").agg(F.count(F.lit(1)).alias("test_posts"), rmse("error").alias("rmse"), rmse("plain").alias("baseline_rmse"))
    medians = group_medians(errors.withColumn("size", F.abs("error")), "cutoff", "size", "median_error")
    report = models.join(tested, "cutoff", "left").join(medians, "cutoff", "left").select(
        "cutoff", "train_posts", F.coalesce("test_posts", F.lit(0)).alias("test_posts"), "rmse", "median_error", "baseline_rmse")
    return models, report


def weekly_backtest(spark: SparkSession, base: str) -> DataFrame:
    """How a model retrained every Monday would have predicted the posts of the week after; weights are kept too."""
    models, report = backtest(weekly_examples(accepted_posts(spark, base)))
    stored(models, "weekly_weights")
    return stored(report, "weekly_backtest")


# ---------------------------------------------------------------- non-linear model

def learned_like_model(spark: SparkSession, base: str) -> DataFrame:
    """(id, prediction, likes) of the test posts, by boosted trees that were trained on the others and saved.

    The trees learn ln(1 + likes), with negative likes as 0, so a post with ten times the likes doesn't weigh ten
    times as much. Without training posts every prediction is 0.
    """
    rows = default_features(checkpointed(unique_posts(spark, base))).withColumn("tag_score", F.col("standard_score"))
    target = F.log1p(F.greatest("likes", F.lit(0)))
    rows = checkpointed(VectorAssembler(inputCols=FEATURES[1:], outputCol="features").transform(rows)
                        .select("id", "split", "features", "likes", target.alias("target")))
    train, test = rows.where("split = 'train'"), rows.where("split = 'test'")
    if train.isEmpty():
        return stored(test.select("id", F.lit(0.0).alias("prediction"), "likes"), "learned_predictions")
    folder = new_run_dir(spark, "learned_like_model")
    GBTRegressor(labelCol="target", lossType="absolute", maxIter=20, maxDepth=5, stepSize=0.2, seed=42).fit(train).write().save(folder)
    scored = GBTRegressionModel.load(folder).transform(test)
    return stored(scored.select("id", F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("prediction"), "likes"), "learned_predictions")
