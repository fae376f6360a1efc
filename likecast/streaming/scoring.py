"""Score streamed posts with a saved likes model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from likecast.functions.text import fold_tag
from likecast.operators import regression as rg
from likecast.operators.features import FEATURES, post_numbers, preset_rows
from likecast.operators.scaling import scaled_value, scaling_stats, standardize
from likecast.operators.split import hash_split
from likecast.operators.tags import tag_counts, tag_occurrences
from likecast.plans.model import split_features
from likecast.session import checkpointed
from likecast.streaming.feed import distinct_lines, read_epochs, start_batches, write_epoch

SCORE_COLUMNS = ["line_id", "id", "prediction", "likes"]


def save_model(posts: DataFrame, folder: str) -> None:
    """Fit least-squares weights on the training posts and save all that scoring needs.

    ``folder/features`` gets weight, mean and deviation of every feature, ``folder/tags`` the training tag counts.
    """
    train = checkpointed(hash_split(posts).where("split = 'train'"))
    rows = checkpointed(preset_rows(split_features(train), presets=("standard",)))
    stats = scaling_stats(rows)
    sums, scale = rg.moments(standardize(rows, stats), FEATURES).first(), stats.first()
    weights = rg.least_squares(rg.Moments.from_row(sums, len(FEATURES)))
    at = lambda name: float(scale[name]) if scale else 0.0
    posts.sparkSession.createDataFrame([(f, float(w), at(f"mean_{f}"), at(f"std_{f}")) for f, w in zip(FEATURES, weights)],
                                       "feature string, weight double, mean double, std double").write.parquet(f"{folder}/features")
    tag_counts(tag_occurrences(train)).write.parquet(f"{folder}/tags")


def score_lines(lines: DataFrame, model: dict[str, tuple[float, float, float]], tags: DataFrame) -> DataFrame:
    """(line_id, id, prediction, likes) of accepted lines, with (weight, mean, deviation) per feature and saved tag counts.

    A tag that the model does not know adds nothing, and neither does a feature that never varied in training.
    """
    tag = lines.select("line_id", F.explode(F.transform("hashtags", fold_tag)).alias("tag"))
    scores = tag.join(tags, "tag").groupBy("line_id").agg(F.sum("tag_count").cast("double").alias("tag_score"))
    rows = lines.select("line_id", "id", "likes", *post_numbers()).join(scores, "line_id", "left").fillna(0.0, ["tag_score"])
    value = F.lit(model["bias"][0])
    for feature in FEATURES[1:]:
        weight, mean, std = map(F.lit, model[feature])
        value = value + weight * scaled_value(F.col(feature), mean, std)
    return rows.select("line_id", "id", value.alias("prediction"), "likes")


def start_scoring(lines: DataFrame, folder: str, out: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Score every accepted line of a streamed feed once, with the model saved in ``folder``, into ``out/scores``."""
    saved = lines.sparkSession.read.parquet(f"{folder}/features").collect()
    model = {r["feature"]: (r["weight"], r["mean"], r["std"]) for r in saved}

    def handle(batch: DataFrame, epoch: int) -> None:
        kept = batch.persist()
        write_epoch(score_lines(kept, model, batch.sparkSession.read.parquet(f"{folder}/tags")), f"{out}/scores", epoch)
        kept.unpersist()
    return start_batches(distinct_lines(lines, ["id", "text", "author", "hashtags", "likes"]), handle, checkpoint, once)


def read_scores(spark: SparkSession, out: str) -> DataFrame | None:
    table = read_epochs(spark, f"{out}/scores", SCORE_COLUMNS)
    return None if table is None else table.drop("epoch")
