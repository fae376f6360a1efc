"""The end-to-end training job: raw posts to fitted weights, held-out cost and a report.

Each stage is written as a table and read back, which cuts the lineage so a
lost executor only recomputes the current stage, and leaves every
intermediate table for inspection. Tables go below a fresh folder of the
shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from likecast.operators.features import FEATURES
from likecast.operators.scaling import label_stats
from likecast.plans.feed import feed_lines
from likecast.plans.model import Setting, WEIGHTS_SCHEMA, fit_runs, scaled_splits, split_posts, weights_rows
from likecast.session import new_run_dir
from likecast.sources.feed import POST_COLUMNS, parse_lines
from likecast.sources.tables import read_table
from likecast.operators.dedupe import unique_posts

# The original job's settings: rate 0.1, stop when the cost falls by less than
# 1e-14, no practical step cap, 80/20 split with seed 42.
REFERENCE_SETTING = Setting(run_id=0, preset="compat", rate=0.1, tolerance=1e-14, max_steps=2147483647, seed=42,
                            train_fraction=0.8, split_method="hash")


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def train_and_report(posts: DataFrame, out_dir: str, setting: Setting = REFERENCE_SETTING) -> DataFrame:
    """Split, score, assemble, scale and fit ``posts`` (one row per id); write every stage.

    Returns the report table: one (metric, value) row per count, label
    statistic, step count, cost and weight.
    """
    spark = posts.sparkSession
    posts = _write(posts, f"{out_dir}/unique_posts")
    split = _write(split_posts(posts, [setting]), f"{out_dir}/split_posts")
    scaled = _write(scaled_splits(split, [setting]), f"{out_dir}/scaled_features")
    result = fit_runs(scaled, [setting])[setting.run_id]
    spark.createDataFrame(weights_rows({setting.run_id: result}), WEIGHTS_SCHEMA).write.parquet(f"{out_dir}/weights")

    train = F.col("split") == "train"
    counts = split.agg(F.count(F.lit(1)).alias("unique_posts"),
                       F.count_if(train & (F.size("hashtags") > 0)).alias("tagged_train_posts"),
                       F.count_if(train).alias("train_examples"), F.count_if(~train).alias("test_examples")).first()
    label = label_stats(split.where(train)).where(F.col("preset") == setting.preset).first()
    metrics = [(k, float(counts[k])) for k in ("unique_posts", "tagged_train_posts", "train_examples", "test_examples")]
    metrics += [("label_mean", label["mean"]), ("label_std", label["std"]),
                ("steps", float(result.fit.steps)), ("train_cost", float(result.fit.history[-1])),
                ("test_cost", result.test_cost)]
    metrics += [(f"weight_{i}", float(w) + 0.0) for i, w in enumerate(result.fit.weights)]
    assert len(result.fit.weights) == len(FEATURES)
    spark.createDataFrame(metrics, "metric STRING, value DOUBLE").write.parquet(f"{out_dir}/report")
    return spark.read.parquet(f"{out_dir}/report")


def like_model_job(spark: SparkSession, base: str) -> DataFrame:
    """Raw feed → quarantine and accepted posts → unique posts → model → report."""
    out = new_run_dir(spark, "like_model_job")
    parsed = parse_lines(feed_lines(spark, base)).select(
        "accepted", "line_id", "batch_id", "received_at", F.when(~F.col("accepted"), F.col("value")).alias("value"), *POST_COLUMNS)
    # One pass over the feed writes both parts: accepted=true holds the posts, accepted=false the quarantined lines.
    parsed.write.partitionBy("accepted").parquet(f"{out}/lines")
    return train_and_report(unique_posts(spark.read.parquet(f"{out}/lines").where("accepted = 'true'")), out)


def snapshot_like_model(spark: SparkSession, base: str) -> DataFrame:
    """The same training job with the validated, cleaned snapshots as the post source."""
    from likecast.sources.snapshots import as_posts, clean, validate
    out = new_run_dir(spark, "snapshot_like_model")
    snaps = read_table(spark, base, "post_snapshots")
    validate(snaps).where(~F.col("valid")).write.parquet(f"{out}/quarantine")
    cleaned = _write(clean(snaps), f"{out}/clean_snapshots")
    return train_and_report(unique_posts(as_posts(cleaned)), out)
