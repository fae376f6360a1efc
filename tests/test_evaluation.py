"""Influence, as-of likes, medians, penalties, weekly retraining and saved models against plain Python and NumPy."""

import hashlib
import math
import random
import re
import statistics
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

import brute
from likecast.operators.asof import last_known
from likecast.operators.influence import account_influence
from likecast.operators.medians import group_medians
from likecast.plans import evaluation, feed, model, snapshots
from likecast.operators.features import FEATURES
from likecast.session import new_run_dir
from likecast.sources.feed import FEED_SCHEMA, parse_lines
from likecast.sources.tables import read_table
from likecast.streaming import feed as streams
from likecast.streaming import scoring

START = datetime(2026, 3, 2)


def solved(votes):
    """The influence equation solved as a linear system."""
    names = sorted({n for pair in votes for n in pair})
    n, place = len(names), {name: i for i, name in enumerate(names)}
    cast = Counter()
    for (sharer, _), count in votes.items():
        cast[sharer] += count
    system = np.eye(n)
    for (sharer, author), count in votes.items():
        system[place[author], place[sharer]] -= 0.85 * count / cast[sharer]
    for name in names:
        if name not in cast:
            system[:, place[name]] -= 0.85 / n
    return dict(zip(names, np.linalg.solve(system, np.full(n, 0.15 / n))))


@pytest.mark.parametrize("votes", [
    {("a", "b"): 2},
    {("a", "b"): 1, ("b", "a"): 3},
    {("a", "b"): 1, ("b", "c"): 1, ("c", "a"): 1, ("c", "d"): 5, ("e", "a"): 2, ("f", "g"): 1, ("g", "f"): 1},
])
def test_influence_of_small_networks(spark, votes):
    table = spark.createDataFrame([(*pair, n) for pair, n in votes.items()], "sharer string, author string, votes long")
    got = {r["screen_name"]: r["influence"] for r in account_influence(table).collect()}
    assert got == pytest.approx(solved(votes), abs=1e-8)


def test_influence_without_votes(spark):
    assert account_influence(spark.createDataFrame([], "sharer string, author string, votes long")).count() == 0


def test_size_estimates_of_influence_stay_small(spark, capsys):
    """Exponents of the sizes in the plan: they may rise by a fixed amount in every pass, but not double."""
    chain = spark.range(12).selectExpr("concat('a', id) AS sharer", "concat('a', id + 1) AS author", "1L AS votes")
    account_influence(chain).explain("cost")
    plan = capsys.readouterr().out
    assert "sizeInBytes=" in plan and all(int(e) < 500 for e in re.findall(r"sizeInBytes=[\d.]+E\+(\d+)", plan))


def test_influence_over_a_feed(spark, odd):
    raw = [tuple(r) for r in read_table(spark, odd, "feed_lines").select("line_id", "batch_id", "received_at", "value").collect()]
    votes = Counter((e["sharer"], e["author"][0]) for e in brute.events(raw) if e["sharer"] not in (None, e["author"][0]))
    got = {r["screen_name"]: r for r in feed.account_influence(spark, odd).collect()}
    assert {k: r["influence"] for k, r in got.items()} == pytest.approx(solved(votes), abs=1e-8)
    assert {k: (r["votes"], r["sharers"]) for k, r in got.items() if r["votes"]} == {
        a: (sum(n for (_, b), n in votes.items() if b == a), sum(b == a for _, b in votes)) for a in {b for _, b in votes}}


def test_last_known_state_at_a_moment(spark):
    rng = random.Random(5)
    moment = lambda: START + timedelta(minutes=10 * rng.randrange(60))
    states = [(i, rng.choice(["a", "a", "a", "b", None]), moment(), rng.randrange(99)) for i in range(60)]
    events = [(i, rng.choice(["a", "a", "b", "c", None]), moment()) for i in range(120)]
    got = last_known(spark.createDataFrame(events, "id long, key string, at timestamp_ntz"),
                     spark.createDataFrame(states, "no long, key string, seen timestamp_ntz, likes long"), "key", "at", ["seen", "no"])
    want = {}
    for i, key, at in events:
        fit = [(seen, no, likes) for no, k, seen, likes in states if k is not None and k == key and seen <= at]
        want[i] = max(fit) if fit else None
    assert {r["id"]: r["known"] and tuple(r["known"]) for r in got.collect()} == want


def test_likes_known_when_shared(spark, odd):
    polls = defaultdict(list)
    for r in snapshots.clean_snapshots(spark, odd).collect():
        polls[r["post_id"]].append((r["captured_at"], r["snapshot_id"], r["likes"]))
    want = {}
    for e in feed.share_events(spark, odd).where("event_at is not null").collect():
        fit = max((p for p in polls[e["original_id"]] if p[0] <= e["event_at"]), default=None)
        want[e["line_id"]] = fit and (*fit, int((e["event_at"] - fit[0]).total_seconds()))
    got = {r["line_id"]: r["captured_at"] and (r["captured_at"], r["snapshot_id"], r["likes"], r["age_seconds"])
           for r in feed.share_likes_asof(spark, odd).collect()}
    assert got == want and any(want.values()) and not all(want.values())


def test_medians(spark):
    rng = random.Random(3)
    groups = {g: [rng.choice([round(rng.gauss(0, 1), 1), rng.random() * 1e7]) for _ in range(n)]
              for g, n in enumerate([1, 2, 3, 10, 999, 1000, 1001, 20_000])}
    rows = [(g, v) for g, values in groups.items() for v in values] + [(0, None), (99, None)]
    got = {r["g"]: r["median"] for r in group_medians(spark.createDataFrame(rows, "g int, v double"), "g", "v").collect()}
    assert got == {g: statistics.median(values) for g, values in groups.items()}


def test_ridge_cross_validation(spark, small):
    rows = model.features_scaled(spark, small).where("preset = 'standard'").toPandas()
    x, y = rows[FEATURES].to_numpy(float), rows["likes"].to_numpy(float)
    fold = np.array([int(hashlib.md5(f"fold:{i}".encode()).hexdigest()[:8], 16) % 5 for i in rows["id"]])
    train, shrink = (rows["split"] == "train").to_numpy(), np.diag([0.0] + [1.0] * 8)

    def fit(part, p):
        n = part.sum()
        return np.linalg.pinv(x[part].T @ x[part] / n + p * shrink, rcond=1e-12) @ (x[part].T @ y[part]) / n

    got = evaluation.ridge_cross_validation(spark, small).collect()
    assert [r["penalty"] for r in got] == [0, 0.001, 0.01, 0.1, 1, 10]
    for r in got:
        errors = np.concatenate([x[train & (fold == f)] @ fit(train & (fold != f), r["penalty"]) - y[train & (fold == f)] for f in range(5)])
        assert r["cv_rmse"] == pytest.approx(math.sqrt((errors ** 2).mean()), rel=1e-5)
        assert r["test_rmse"] == pytest.approx(math.sqrt(((x[~train] @ fit(train, r["penalty"]) - y[~train]) ** 2).mean()), rel=1e-5)
    assert [r["chosen"] for r in got] == [r["cv_rmse"] == min(g["cv_rmse"] for g in got) for r in got]


def test_weekly_examples(spark, small):
    posts = feed.accepted_posts(spark, small)
    seen = posts.collect()
    best = lambda rows: {i: max((r["likes"], tuple(r["author"]), r["text"], r["hashtags"]) for r in rows if r["id"] == i) for i in {r["id"] for r in rows}}
    want, cutoff = {}, START
    while cutoff <= max(r["received_at"] for r in seen):
        if cutoff > min(r["received_at"] for r in seen):
            known = best([r for r in seen if r["received_at"] < cutoff])
            fresh = best([r for r in seen if cutoff <= r["received_at"] < cutoff + timedelta(7) and r["id"] not in known])
            want |= {(cutoff, "train", i): b for i, b in known.items()} | {(cutoff, "test", i): b for i, b in fresh.items()}
        cutoff += timedelta(7)
    got = evaluation.weekly_examples(posts).collect()
    assert {(r["cutoff"], r["split"], r["id"]): (r["likes"], tuple(r["author"]), r["text"], r["hashtags"]) for r in got} == want
    assert len(got) == len(want)


def test_later_lines_leave_earlier_weeks_alone(spark, small):
    posts = feed.accepted_posts(spark, small)
    half = posts.where(posts["received_at"] < START + timedelta(days=16))
    reports = [{r["cutoff"]: r for r in evaluation.backtest(evaluation.weekly_examples(p))[0].collect()} for p in (posts, half)]
    assert reports[1] and all(reports[0][c]["weights"] == pytest.approx(r["weights"], rel=1e-6) for c, r in reports[1].items())


def test_learned_model_beats_the_median(spark, data_dir):
    rows = evaluation.learned_like_model(spark, f"{data_dir}/sf0.01").collect()
    target = [math.log1p(max(0, r["likes"])) for r in rows]
    error = statistics.mean(abs(math.log1p(r["prediction"]) - t) for r, t in zip(rows, target))
    assert all(r["prediction"] >= 0 for r in rows)
    assert error < statistics.mean(abs(statistics.median(target) - t) for t in target)


def test_streamed_scores_do_not_depend_on_batches(spark, small):
    folder = new_run_dir(spark, "saved_model")
    scoring.save_model(snapshots.snapshot_unique_posts(spark, small), folder)
    lines = read_table(spark, small, "feed_lines").select(*FEED_SCHEMA.names)
    tables = []
    for parts in (1, 3):
        root = new_run_dir(spark, "score_stream")
        for i in range(parts):
            part = lines.where(lines["line_id"] % parts == i)
            part.unionByName(lines.limit(20)).write.mode("append").parquet(f"{root}/landing")  # copies come again later
            scoring.start_scoring(streams.read_feed_stream(spark, f"{root}/landing"), folder, f"{root}/out", f"{root}/checkpoint").awaitTermination()
        tables.append(sorted(tuple(r) for r in scoring.read_scores(spark, f"{root}/out").collect()))
    assert tables[0] == tables[1]
    saved = {r["feature"]: r for r in spark.read.parquet(f"{folder}/features").collect()}
    tags = {r["tag"]: r["tag_count"] for r in spark.read.parquet(f"{folder}/tags").collect()}
    accepted = {r["line_id"]: r for r in parse_lines(lines).where("accepted").collect()}
    assert [t[0] for t in tables[0]] == sorted(accepted)
    for line, post, prediction, likes in tables[0][:200]:
        r = accepted[line]
        values = [1.0, len(r["text"].encode("utf-16-le")) / 2, sum(tags.get(t.lower(), 0) for t in r["hashtags"] if t.isascii()), *list(r["author"])[1:]]
        if not all(t.isascii() for t in r["hashtags"]):
            continue
        want = saved["bias"]["weight"] + sum(saved[f]["weight"] * (v - saved[f]["mean"]) / saved[f]["std"]
                                             for f, v in zip(FEATURES[1:], values[1:]) if saved[f]["std"])
        assert (post, likes) == (r["id"], r["likes"]) and prediction == pytest.approx(want, rel=1e-6, abs=1e-6)
