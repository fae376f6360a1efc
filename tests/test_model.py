"""Model operators on small hand-worked inputs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from likecast.operators import regression as rg
from likecast.operators.features import FEATURES, post_features, preset_rows
from likecast.operators.scaling import label_stats, scaling_stats, standardize
from likecast.operators.tags import split_tag_scores, tag_counts, tag_occurrences, tag_scores
from likecast.functions.text import utf16_length
from likecast.plans import job, model
from likecast.plans.feed import unique_posts
from likecast.session import checkpointed

AUTHOR = "struct<screen_name:string,followers_count:int,friends_count:int,listed_count:int,favourites_count:int," \
         "statuses_count:int,verified:boolean>"
SCHEMA = f"id string, text string, author {AUTHOR}, hashtags array<string>, likes int, split string"


def three_posts(spark):
    # Made-up posts: a retweet (139 UTF-16 units, tags a, b) and two quotes (141 units).
    a1 = ("u1", 738, 512, 12, 365, 460, False)
    a2 = ("u2", 513958, 2039, 1672, 2145, 3635, True)
    rows = [("p1", "x" * 139, a1, ["a", "b"], 71, "train"),
            ("p2", "y" * 139 + "👋", a2, ["a"], 33, "train"),
            ("p3", "z" * 139 + "👋", a2, ["A", "c"], 33, "train")]
    return spark.createDataFrame(rows, SCHEMA)


def test_utf16_length(spark):
    assert spark.range(1).select(utf16_length(F.lit("a👋"))).first()[0] == 3


def test_tag_counts_and_scores(spark):
    posts = spark.createDataFrame([("1", ["A", "a"]), ("2", ["a", "b"]), ("3", [])], "id string, hashtags array<string>")
    occ = tag_occurrences(posts)
    counts = {r["tag"]: r["tag_count"] for r in tag_counts(occ).collect()}
    assert counts == {"a": 3, "b": 1}
    assert {r["id"]: r["tag_score"] for r in tag_scores(occ, tag_counts(occ)).collect()} == {"1": 6, "2": 4}


def _scaled(spark, posts, presets=("compat",)):
    occ = tag_occurrences(posts, keep=["id", "split"])
    feats = post_features(posts, split_tag_scores(occ))
    rows = preset_rows(feats, presets=presets)
    return standardize(rows, scaling_stats(rows))


def test_worked_example(spark):
    posts = three_posts(spark)
    scaled = {r["id"]: r for r in _scaled(spark, posts).collect()}
    s2 = math.sqrt(2)
    assert [scaled[i]["tag_score"] for i in ("p1", "p2", "p3")] == pytest.approx([1 / s2, -s2, 1 / s2])
    assert all(scaled[i]["bias"] == 0 for i in scaled)
    assert [scaled[i]["followers_count"] for i in ("p1", "p2", "p3")] == pytest.approx([-s2, 1 / s2, 1 / s2])
    m = rg.Moments.from_row(rg.moments(_scaled(spark, posts), FEATURES).first(), len(FEATURES))
    assert m.sse(np.zeros(9)) / 6 == pytest.approx(1203.166667, abs=1e-6)
    fit = rg.descend(m, 0.1, 0.0, 1)
    want = [0, -1.791337, 0.895669] + [-1.791337] * 6
    assert fit.weights == pytest.approx(want, abs=1e-6)
    assert fit.history[1] == pytest.approx(1055.156667, abs=1e-6)
    ls = {r["preset"]: (r["mean"], r["std"]) for r in label_stats(posts).collect()}
    assert ls["compat"] == pytest.approx((45, 17.925773), abs=1e-6)
    assert ls["standard"] == pytest.approx((45.666667, 17.913372), abs=1e-6)


def test_compat_test_split_uses_training_count(spark):
    # Eight training rows (N = 8) and two test rows whose statuses_count is 2 and 6.
    a = lambda v: ("u", 1, 1, 1, 1, v, False)
    rows = [(f"t{i}", "x", a(i), [], 1, "train") for i in range(8)]
    rows += [("s1", "x", a(2), [], 1, "test"), ("s2", "x", a(6), [], 1, "test")]
    posts = spark.createDataFrame(rows, SCHEMA)
    occ = tag_occurrences(posts, keep=["id", "split"])
    feats = post_features(posts, split_tag_scores(occ))
    stats = scaling_stats(preset_rows(feats, presets=("compat",))).where("split = 'test'").first()
    assert stats["mean_statuses_count"] == pytest.approx(1.0)
    assert stats["std_statuses_count"] == pytest.approx(math.sqrt(3.25))
    scaled = _scaled(spark, posts).where("split = 'test'").collect()
    assert all(r["bias"] == pytest.approx(2.0) for r in scaled)


@pytest.mark.parametrize("preset, cost", [("compat", 0.5), ("standard", 2.0)])
def test_cost_divisors(preset, cost):
    # Residuals 2, 2 on two test rows, with N = 8 training rows.
    setting = model.Setting(1, preset, 0.1, 0.0, 0, 42, 0.8, "hash")
    train, test = (rg.Moments(n, np.zeros((9, 9)), np.zeros(9), 8.0) for n in (8, 2))
    assert model.RunResult(setting, rg.descend(train, 0.1, 0.0, 0), train, test).test_cost == cost


def test_label_mean_is_exact_for_many_rows(spark):
    # 3,000,001 rows with a sum of 135,000,044: just below 45 per row.
    likes = F.when(F.col("id") == 0, 44).otherwise(45).cast("int")
    got = {r["preset"]: r for r in label_stats(spark.range(3_000_001).select(likes.alias("likes"))).collect()}
    assert got["compat"]["mean"] == 44 and got["compat"]["std"] == pytest.approx(1.0, abs=1e-3)
    below = spark.createDataFrame([(-1,), (0,)], "likes int")
    assert {r["preset"]: r["mean"] for r in label_stats(below).collect()} == {"compat": -1, "standard": -0.5}


def test_settings_share_the_work_of_a_split(spark, small):
    posts = checkpointed(unique_posts(spark, small))
    settings = [model.Setting(i, ("compat", "standard")[i % 2], 0.1, 0.0, i % 3, 42, 0.8, "hash") for i in range(300)]
    rows = model.split_posts(posts, settings)
    assert rows.count() == posts.count()
    scaled = model.scaled_splits(rows, settings).cache()
    results = model.fit_runs(scaled, settings)
    assert len(results) == 300 and results[0].fit.weights == pytest.approx(results[6].fit.weights)
    got = model.predictions(scaled, {i: results[i] for i in (2, 5)}).groupBy("run_id").count().collect()
    assert {r["run_id"]: r["count"] for r in got} == {2: posts.count(), 5: posts.count()}


def test_jobs_agree_with_plain_matrix_sums(spark, small):
    """Costs, gradient steps and held-out costs, recomputed from the scaled rows with NumPy."""
    rows = model.features_scaled(spark, small).collect()
    part = {}
    for preset in ("compat", "standard"):
        for split in ("train", "test"):
            own = [r for r in rows if r["preset"] == preset and r["split"] == split]
            part[preset, split] = np.array([[r[c] for c in FEATURES] for r in own]), np.array([r["likes"] for r in own], float)
    weights = {i: np.array([w[f] for f in FEATURES]) for i, w in model.read_models(spark, small).items()}
    n = len(part["compat", "train"][1])
    for r in model.linear_cost(spark, small).collect():
        x, y = part[r["preset"], r["split"]]
        divisor = n if r["preset"] == "compat" else len(y)
        assert r["cost"] == pytest.approx(((x @ weights[r["model_id"]] - y) ** 2).sum() / (2 * divisor), rel=1e-6)
    x, y = part["compat", "train"]
    for r in model.gradient_step(spark, small).collect():
        w = weights[r["model_id"]]
        assert r["weight"] == pytest.approx((w - 0.1 * x.T @ (x @ w - y) / n)[r["position"]], rel=1e-6, abs=1e-6)
    settings = [s for s in model.read_settings(spark, small) if (s.seed, s.train_fraction) == (42, 0.8) and s.max_steps <= 500]
    costs = {r["run_id"]: r for r in model.holdout_cost(spark, small).collect()}
    for s in settings:
        (x, y), (tx, ty), w = part[s.preset, "train"], part[s.preset, "test"], np.zeros(9)
        for _ in range(costs[s.run_id]["steps"]):
            w = w - s.rate * x.T @ (x @ w - y) / n
        assert costs[s.run_id]["train_cost"] == pytest.approx(((x @ w - y) ** 2).sum() / (2 * n), rel=1e-6)
        assert costs[s.run_id]["test_cost"] == pytest.approx(
            ((tx @ w - ty) ** 2).sum() / (2 * (n if s.preset == "compat" else len(ty))), rel=1e-6)


def test_overshoot_stops_after_one_step():
    # x = y = (-1, 1), rate 3: the cost rises from 0.5 to 2 and the new weight is kept.
    m = rg.Moments(2, np.array([[2.0]]), np.array([2.0]), 2.0)
    fit = rg.descend(m, 3.0, 1e-14, 100)
    assert fit.weights == pytest.approx([3.0])
    assert fit.history == pytest.approx([0.5, 2.0])


def test_no_steps_keeps_initial():
    m = rg.Moments(2, np.eye(2), np.ones(2), 2.0)
    fit = rg.descend(m, 0.1, 0.0, 0)
    assert list(fit.weights) == [0.0, 0.0] and fit.steps == 0


def test_empty_training_raises():
    with pytest.raises(ValueError):
        rg.descend(rg.Moments(0, np.zeros((1, 1)), np.zeros(1), 0.0), 0.1, 0.0, 5)


def test_moments_match_scan_and_numpy(spark, small):
    scaled = model.scaled_presets(model.default_features(unique_posts(spark, small)), presets=("compat",)).where(
        "split = 'train'").persist()
    m = rg.Moments.from_row(rg.moments(scaled, FEATURES).first(), len(FEATURES))
    a = rg.descend(m, 0.1, 0.0, 10)
    b = rg.descend_scan(scaled, FEATURES, "likes", 0.1, 0.0, 10)
    assert a.weights == pytest.approx(b.weights, rel=1e-9, abs=1e-9)
    assert a.history == pytest.approx(b.history, rel=1e-9)
    X = np.array([[r[c] for c in FEATURES] for r in scaled.collect()])
    y = np.array([r["likes"] for r in scaled.collect()], dtype=float)
    lst = np.linalg.lstsq(X, y, rcond=None)[0]
    assert rg.least_squares(m) == pytest.approx(lst, rel=1e-6, abs=1e-6)
    scaled.unpersist()


def test_standard_bias_stays_one(spark):
    scaled = _scaled(spark, three_posts(spark), presets=("standard",)).collect()
    assert all(r["bias"] == 1.0 for r in scaled)


def test_training_job_reports_the_counts_of_the_feed(spark, small):
    report = dict(map(tuple, job.like_model_job(spark, small).collect()))
    posts = unique_posts(spark, small).count()
    assert report["unique_posts"] == posts == report["train_examples"] + report["test_examples"]
    assert report["train_cost"] > 0 and report["weight_0"] == 0
