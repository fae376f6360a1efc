"""The like-prediction model: split, features, scaling, descent fit and evaluation.

Two presets exist (see :mod:`likecast.operators.scaling`): ``compat`` reproduces
the original job's arithmetic, ``standard`` is the statistically sound variant.
Features are made once per distinct split (seed and training share), however many
run settings use it. One aggregate then gives the moments of every split and
preset, and each setting is fitted from those.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from likecast.operators import regression as rg
from likecast.functions.text import vector_text
from likecast.operators.features import FEATURES, post_features, preset_rows
from likecast.operators.posts import posts_preview
from likecast.operators.scaling import label_stats, scaling_stats, standardize, stats_long
from likecast.operators.split import hash_split, hash_split_column, hash_threshold, random_split
from likecast.operators.tags import split_tag_scores, tag_occurrences
from likecast.plans.feed import unique_posts
from likecast.session import checkpointed
from likecast.sources.tables import read_table

MODELS_PER_PLAN = 100


# ---------------------------------------------------------------- examples

def split_features(posts: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Unscaled examples of posts that carry ``split``: both tag scores within the split."""
    by = by or []
    occ = tag_occurrences(posts, keep=by + ["id", "split"])
    return post_features(posts, split_tag_scores(occ, by), by)


def default_features(posts: DataFrame) -> DataFrame:
    """Examples on the default split (seed 42, 80% train by id hash)."""
    return split_features(hash_split(posts))


def scaled_presets(features: DataFrame, presets=("compat", "standard")) -> DataFrame:
    """Scaled examples, one row per preset and post."""
    rows = preset_rows(features, presets=presets)
    return standardize(rows, scaling_stats(rows))


def feature_stats_table(features: DataFrame) -> DataFrame:
    return stats_long(scaling_stats(preset_rows(features)))


# ---------------------------------------------------------------- run settings

@dataclass
class Setting:
    run_id: int
    preset: str
    rate: float
    tolerance: float
    max_steps: int
    seed: int
    train_fraction: float
    split_method: str


def read_settings(spark: SparkSession, base: str, method: str | None = "hash") -> list[Setting]:
    df = read_table(spark, base, "run_settings")
    if method is not None:
        df = df.where(F.col("split_method") == method)
    rows = df.orderBy("run_id").collect()
    return [Setting(int(r.run_id), r.preset, float(r.rate), float(r.tolerance), int(r.max_steps), int(r.seed),
                    float(r.train_fraction), r.split_method) for r in rows]


def distinct_splits(settings: list[Setting]) -> list[tuple[int, float]]:
    """The different (seed, train_fraction) of the settings; a split's id is its place in this list."""
    return sorted({(s.seed, s.train_fraction) for s in settings})


def split_posts(posts: DataFrame, settings: list[Setting]) -> DataFrame:
    """``posts`` once per distinct hash split of the settings, with ``split_id`` and ``split``."""
    splits = F.array(*[
        F.struct(F.lit(i).alias("split_id"), hash_split_column(F.col("id"), F.lit(seed), F.lit(hash_threshold(share))).alias("split"))
        for i, (seed, share) in enumerate(distinct_splits(settings))])
    return posts.select("*", F.explode(splits).alias("_s")).select("_s.split_id", "_s.split", *posts.columns)


def scaled_splits(posts: DataFrame, settings: list[Setting]) -> DataFrame:
    """Scaled examples per ``split_id`` and preset that the settings use, each with its own statistics."""
    feats = split_features(posts, by=["split_id"])
    rows = preset_rows(feats, by=["split_id"], presets=tuple(sorted({s.preset for s in settings})))
    return standardize(rows, scaling_stats(rows, by=["split_id"]), by=["split_id"])


@dataclass
class RunResult:
    setting: Setting
    fit: rg.Fit
    train: rg.Moments
    test: rg.Moments

    @property
    def test_cost(self) -> float | None:
        if self.test.n == 0:
            return None
        divisor = 2 * self.train.n if self.setting.preset == "compat" else 2 * self.test.n
        return self.test.sse(self.fit.weights) / divisor


def fit_runs(scaled: DataFrame, settings: list[Setting]) -> dict[int, RunResult]:
    """Fit every run from the training moments of its split and preset; all moments come from one aggregate."""
    d, splits = len(FEATURES), distinct_splits(settings)
    got = {(r["split_id"], r["preset"], r["split"]): rg.Moments.from_row(r, d)
           for r in rg.moments(scaled, FEATURES, "likes", by=["split_id", "preset", "split"]).collect()}
    empty = rg.Moments(0, np.zeros((d, d)), np.zeros(d), 0.0)
    out = {}
    for s in settings:
        train, test = (got.get((splits.index((s.seed, s.train_fraction)), s.preset, part), empty) for part in ("train", "test"))
        out[s.run_id] = RunResult(s, rg.descend(train, s.rate, s.tolerance, s.max_steps), train, test)
    return out


def weights_rows(results: dict[int, RunResult]) -> list[tuple]:
    return [(rid, pos, FEATURES[pos], float(r.fit.weights[pos]) + 0.0)
            for rid, r in sorted(results.items()) for pos in range(len(FEATURES))]


WEIGHTS_SCHEMA = T.StructType([T.StructField("run_id", T.LongType()), T.StructField("position", T.IntegerType()),
                               T.StructField("feature", T.StringType()), T.StructField("weight", T.DoubleType())])


def hash_runs(spark: SparkSession, base: str, posts: DataFrame) -> tuple[DataFrame, dict[int, RunResult]]:
    settings = read_settings(spark, base, "hash")
    if not settings:
        return None, {}
    scaled = checkpointed(scaled_splits(split_posts(posts, settings), settings))
    return scaled, fit_runs(scaled, settings)


def predictions(scaled: DataFrame, results: dict[int, RunResult]) -> DataFrame:
    """Prediction and residual per run and post. The fitted weights, a row per run setting, are broadcast."""
    splits = distinct_splits([r.setting for r in results.values()])
    rows = [(rid, splits.index((r.setting.seed, r.setting.train_fraction)), r.setting.preset, r.fit.weights.tolist())
            for rid, r in results.items()]
    fitted = scaled.sparkSession.createDataFrame(rows, "run_id long, split_id int, preset string, weights array<double>")
    value = rg.prediction({f: F.col("weights")[i] for i, f in enumerate(FEATURES)})
    return (scaled.join(F.broadcast(fitted), ["split_id", "preset"])
            .select("run_id", "id", "split", value.alias("prediction"), "likes")
            .withColumn("residual", F.col("prediction") - F.col("likes")))


# ---------------------------------------------------------------- stored models

def read_models(spark: SparkSession, base: str) -> dict[int, dict[str, float]]:
    models: dict[int, dict[str, float]] = {}
    for r in read_table(spark, base, "model_weights").collect():
        models.setdefault(int(r.model_id), {})[r.feature] = float(r.weight)
    return models


def model_predictions(scaled: DataFrame, models: dict[int, dict[str, float]]) -> DataFrame:
    """One row per model and example. Models enter as literals, so many others take several passes."""
    keep, ids, parts = [c for c in ("preset",) if c in scaled.columns], sorted(models), []
    for first in range(0, max(1, len(ids)), MODELS_PER_PLAN):
        per = F.array(*[F.struct(F.lit(i).cast("long").alias("model_id"),
                                 rg.prediction({f: models[i].get(f, 0.0) for f in FEATURES}).alias("prediction"))
                        for i in ids[first:first + MODELS_PER_PLAN]]).cast("array<struct<model_id: bigint, prediction: double>>")
        parts.append(scaled.select(*keep, "id", "split", "likes", F.explode(per).alias("_m")).select(
            "_m.model_id", *keep, "id", "split", "_m.prediction", "likes"))
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- jobs over the default split

def _posts(spark: SparkSession, base: str) -> DataFrame:
    """Unique posts, checkpointed to the shared folder.

    Every model job reads them in several branches (tag counts, features,
    statistics); the checkpoint runs the parse and dedupe once and cuts the
    lineage, so a lost executor recomputes from the checkpoint, not the feed.
    """
    return checkpointed(unique_posts(spark, base))


def post_features_table(spark: SparkSession, base: str) -> DataFrame:
    """Unscaled examples of every unique post on the default split (compat tag score)."""
    return default_features(_posts(spark, base)).drop("standard_score")


def tag_scores_split(spark: SparkSession, base: str) -> DataFrame:
    posts = hash_split(_posts(spark, base))
    occ = tag_occurrences(posts, keep=["id", "split"])
    return split_tag_scores(occ)


def settings_splits(spark: SparkSession, base: str) -> DataFrame:
    """The split of every unique post under every hash-split run setting."""
    settings = read_settings(spark, base, "hash")
    runs = F.array(*[F.struct(F.lit(s.run_id).cast("long").alias("run_id"), F.lit(s.seed).alias("seed"),
                              F.lit(hash_threshold(s.train_fraction)).cast("long").alias("threshold")) for s in settings])
    runs = runs.cast("array<struct<run_id: bigint, seed: bigint, threshold: bigint>>")
    return unique_posts(spark, base).select("id", F.explode(runs).alias("r")).select(
        "r.run_id", "id", hash_split_column(F.col("id"), F.col("r.seed"), F.col("r.threshold")).alias("split"))


def stage_counts(spark: SparkSession, base: str) -> DataFrame:
    posts = hash_split(unique_posts(spark, base))
    tagged = F.size("hashtags") > 0
    train = F.col("split") == "train"
    one = posts.agg(F.count(F.lit(1)).alias("unique_posts"), F.count_if(train).alias("train_examples"),
                    F.count_if(~train).alias("test_examples"), F.count_if(train & tagged).alias("tagged_train_posts"),
                    F.count_if(~train & tagged).alias("tagged_test_posts"))
    return one.unpivot([], ["unique_posts", "train_examples", "test_examples", "tagged_train_posts",
                            "tagged_test_posts"], "metric", "value")


def label_stats_table(spark: SparkSession, base: str) -> DataFrame:
    train = hash_split(unique_posts(spark, base)).where(F.col("split") == "train")
    return label_stats(train, "likes")


def feature_stats(spark: SparkSession, base: str) -> DataFrame:
    return feature_stats_table(default_features(_posts(spark, base)))


def features_scaled(spark: SparkSession, base: str) -> DataFrame:
    s = scaled_presets(default_features(_posts(spark, base)))
    return s.select("preset", "id", "split", *FEATURES, "likes")


def features_preview(spark: SparkSession, base: str) -> DataFrame:
    train = post_features_table(spark, base).where(F.col("split") == "train").orderBy("id").limit(10)
    return train.select("id", vector_text([F.col(c) for c in FEATURES]).alias("features"),
                        F.lit(len(FEATURES)).cast("int").alias("width"), "likes")


def features_scaled_preview(spark: SparkSession, base: str) -> DataFrame:
    """The ten training examples with the smallest ids, their scaled features written as one vector."""
    scaled = scaled_presets(default_features(_posts(spark, base)), presets=("compat",))
    return (scaled.where("split = 'train'").orderBy("id").limit(10)
            .select("id", vector_text([F.col(c) for c in FEATURES]).alias("features"), "likes"))


def tag_scores_preview(spark: SparkSession, base: str) -> DataFrame:
    """The ten tagged training posts with the smallest ids: a one-line summary and the hashtag score."""
    posts = hash_split(_posts(spark, base)).where("split = 'train'")
    scores = split_tag_scores(tag_occurrences(posts, keep=["id", "split"]))
    first = posts_preview(posts.where(F.size("hashtags") > 0))
    return scores.join(first, "id").select("id", "summary", F.col("compat_score").alias("tag_score"))


def feature_correlations(spark: SparkSession, base: str) -> DataFrame:
    """Pearson correlation of each unscaled feature with likes over training examples."""
    train = post_features_table(spark, base).where(F.col("split") == "train")
    y = F.col("likes").cast("double")
    cols = [c for c in FEATURES if c != "bias"]
    aggs = [F.count(F.lit(1)).alias("n"), (F.min(y) == F.max(y)).alias("y_const")]
    for c in cols:
        aggs += [F.corr(F.col(c), y).alias(f"r_{c}"), (F.min(c) == F.max(c)).alias(f"c_{c}")]
    one = train.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("feature"),
                              F.when((F.col("n") >= 2) & ~F.col("y_const") & ~F.col(f"c_{c}"),
                                     F.col(f"r_{c}")).alias("correlation")) for c in cols])
    return one.select(F.explode(rows).alias("r")).select("r.feature", "r.correlation")


def _default_moments(spark: SparkSession, base: str) -> dict[tuple[str, str], rg.Moments]:
    scaled = scaled_presets(default_features(_posts(spark, base)))
    rows = rg.moments(scaled, FEATURES, "likes", by=["preset", "split"]).collect()
    return {(r["preset"], r["split"]): rg.Moments.from_row(r, len(FEATURES)) for r in rows}


def _weights_vector(w: dict[str, float]) -> np.ndarray:
    return np.array([w.get(f, 0.0) for f in FEATURES])


def linear_predict(spark: SparkSession, base: str) -> DataFrame:
    scaled = scaled_presets(default_features(_posts(spark, base)), presets=("compat",))
    return model_predictions(scaled, read_models(spark, base)).select("model_id", "id", "split", "prediction", "likes")


def linear_cost(spark: SparkSession, base: str) -> DataFrame:
    """Half mean squared error per stored model, preset and split, from one moments aggregate."""
    models = read_models(spark, base)
    mom = _default_moments(spark, base)
    d = len(FEATURES)
    out = []
    for mid, w in sorted(models.items()):
        wv = _weights_vector(w)
        for preset in ("compat", "standard"):
            n_train = mom.get((preset, "train"), rg.Moments(0, np.zeros((d, d)), np.zeros(d), 0.0)).n
            for split in ("train", "test"):
                m = mom.get((preset, split))
                cost = None
                if m is not None and m.n > 0:
                    div = 2 * n_train if preset == "compat" else 2 * m.n
                    cost = m.sse(wv) / div if div else None
                out.append((mid, preset, split, cost))
    schema = "model_id BIGINT, preset STRING, split STRING, cost DOUBLE"
    return spark.createDataFrame(out, schema)


def gradient_step(spark: SparkSession, base: str, rate: float = 0.1) -> DataFrame:
    """One simultaneous descent step from every stored model on compat training rows."""
    models = read_models(spark, base)
    m = _default_moments(spark, base).get(("compat", "train"))
    out = []
    for mid, w in sorted(models.items()):
        wv = _weights_vector(w)
        new = wv - rate * (m.G @ wv - m.b) / m.n if m is not None and m.n else wv * float("nan")
        out += [(mid, pos, FEATURES[pos], float(new[pos]) + 0.0) for pos in range(len(FEATURES))]
    return spark.createDataFrame(out, "model_id BIGINT, position INT, feature STRING, weight DOUBLE")


def ols_weights(spark: SparkSession, base: str) -> DataFrame:
    """Least-squares weights (minimum norm) per preset on the default split."""
    mom = _default_moments(spark, base)
    out = []
    for preset in ("compat", "standard"):
        m = mom.get((preset, "train"))
        if m is None:
            continue
        w = rg.least_squares(m)
        out += [(preset, pos, FEATURES[pos], float(w[pos]) + 0.0) for pos in range(len(FEATURES))]
    return spark.createDataFrame(out, "preset STRING, position INT, feature STRING, weight DOUBLE")


# ---------------------------------------------------------------- jobs over run settings

def fit_weights(spark: SparkSession, base: str) -> DataFrame:
    _, results = hash_runs(spark, base, _posts(spark, base))
    return spark.createDataFrame(weights_rows(results), WEIGHTS_SCHEMA)


def fit_history(spark: SparkSession, base: str) -> DataFrame:
    _, results = hash_runs(spark, base, _posts(spark, base))
    rows = [(rid, k, float(c)) for rid, r in sorted(results.items()) for k, c in enumerate(r.fit.history)]
    return spark.createDataFrame(rows, "run_id BIGINT, step INT, cost DOUBLE")


HOLDOUT_SCHEMA = "run_id BIGINT, steps INT, train_cost DOUBLE, test_cost DOUBLE"


def _holdout_rows(results: dict[int, RunResult]) -> list[tuple]:
    return [(rid, r.fit.steps, float(r.fit.history[-1]), r.test_cost) for rid, r in sorted(results.items())]


def holdout_cost(spark: SparkSession, base: str) -> DataFrame:
    _, results = hash_runs(spark, base, _posts(spark, base))
    return spark.createDataFrame(_holdout_rows(results), HOLDOUT_SCHEMA)


def post_predictions(spark: SparkSession, base: str) -> DataFrame:
    scaled, results = hash_runs(spark, base, _posts(spark, base))
    if scaled is None:
        return spark.createDataFrame([], "run_id BIGINT, id STRING, split STRING, prediction DOUBLE, likes INT, "
                                         "residual DOUBLE")
    return predictions(scaled, results)


def random_split_fit(spark: SparkSession, base: str) -> DataFrame:
    """Fit and evaluate every 'random' run setting on a seeded random split.

    Random draws depend on the data layout, so the split is checkpointed once
    and every later stage reads that fixed assignment.
    """
    settings = read_settings(spark, base, "random")
    if not settings:
        return spark.createDataFrame([], HOLDOUT_SCHEMA + ", train_examples BIGINT, test_examples BIGINT")
    posts = _posts(spark, base)
    parts = [random_split(posts, seed, share).select(F.lit(i).alias("split_id"), "split", *posts.columns)
             for i, (seed, share) in enumerate(distinct_splits(settings))]
    scaled = scaled_splits(checkpointed(reduce(DataFrame.unionByName, parts)), settings)
    results = fit_runs(scaled, settings)
    rows = [(rid, r.fit.steps, float(r.fit.history[-1]), r.test_cost, r.train.n, r.test.n)
            for rid, r in sorted(results.items())]
    return spark.createDataFrame(rows, HOLDOUT_SCHEMA + ", train_examples BIGINT, test_examples BIGINT")
