"""Summaries of unique posts and of sightings against plain Python over the same rows."""

import hashlib
from collections import Counter, defaultdict
from itertools import combinations
from statistics import mean

import pytest

import brute
from likecast.plans import feed, model, posts
from likecast.sources.tables import read_table
from reference_ingest import ingest


@pytest.fixture(scope="module", params=["small", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def raw(spark, base):
    return [tuple(r) for r in read_table(spark, base, "feed_lines").select(
        "line_id", "batch_id", "received_at", "value").collect()]


@pytest.fixture(scope="module")
def unique(raw):
    """id -> (id, text, author, hashtags, likes) of the most liked sighting."""
    best = {}
    for *_, value in raw:
        p = ingest(value)
        rank = lambda q: (q[4], tuple(q[2]), q[1], list(q[3]))
        if p is not None and (p[0] not in best or rank(p) > rank(best[p[0]])):
            best[p[0]] = p
    return best


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def in_training(post_id):
    return hashlib.md5(f"42:{post_id}".encode()).hexdigest()[:8] < "cccccccd"


def grouped(pairs):
    out = defaultdict(list)
    for key, value in pairs:
        out[key].append(value)
    return out


def test_likes_by_author_size_and_verification(spark, base, unique):
    likes = grouped((p[2][0], p[4]) for p in unique.values())
    assert rows(posts.author_engagement(spark, base)) == sorted(
        ((k, len(v), sum(v), sum(v) / len(v)) for k, v in likes.items()), key=repr)
    size = lambda n: -1 if n < 0 else 0 if n == 0 else len(str(n))
    likes = grouped((size(p[4]), p[4]) for p in unique.values())
    assert rows(posts.likes_histogram(spark, base)) == sorted(
        ((k, len(v), min(v), max(v)) for k, v in likes.items()), key=repr)
    likes = grouped((p[2][6], p[4]) for p in unique.values())
    assert {r.verified: (r.posts, r.mean_likes, r.max_likes) for r in posts.verified_likes(spark, base).collect()} == {
        k: (len(v), pytest.approx(mean(v)), max(v)) for k, v in likes.items()}


def test_likes_pairs_and_ranks_of_tags(spark, base, unique):
    tags = {i: {t.lower() for t in p[3]} for i, p in unique.items()}
    likes = grouped((t, unique[i][4]) for i, found in tags.items() for t in found)
    assert {r.tag: (r.posts, r.mean_likes) for r in posts.tag_mean_likes(spark, base).collect()} == {
        k: (len(v), pytest.approx(mean(v))) for k, v in likes.items()}
    pairs = Counter(pair for found in tags.values() for pair in combinations(sorted(found), 2))
    assert {(r.tag_a, r.tag_b): r.posts for r in posts.tag_cooccurrence(spark, base).collect()} == pairs
    counts = Counter(t.lower() for p in unique.values() for t in p[3])
    top = sorted(counts.items(), key=lambda c: (-c[1], c[0]))[:10]
    assert sorted(tuple(r) for r in posts.top_tags(spark, base).collect()) == [(i, *c) for i, c in enumerate(top, 1)]


def test_preview_has_the_smallest_ids_with_their_summary(spark, base, unique):
    def shown(p):
        length = len(p[1].encode("utf-16-le")) // 2
        return p[0], length, p[2][0], list(p[3]), p[4], f"Tweet({p[0]}, {length}, {p[2][0]}, [{','.join(p[3])}], {p[4]})"
    assert sorted(tuple(r) for r in posts.posts_preview(spark, base).collect()) == [shown(unique[i]) for i in sorted(unique)[:10]]


def test_split_and_stage_counts(spark, base, unique):
    assert dict(map(tuple, posts.posts_split(spark, base).collect())) == {
        i: "train" if in_training(i) else "test" for i in unique}
    train, test = ([p for i, p in unique.items() if in_training(i) == side] for side in (True, False))
    assert dict(map(tuple, model.stage_counts(spark, base).collect())) == {
        "unique_posts": len(unique), "train_examples": len(train), "test_examples": len(test),
        "tagged_train_posts": sum(bool(p[3]) for p in train), "tagged_test_posts": sum(bool(p[3]) for p in test)}


def test_random_split_is_complete_and_near_its_share(spark, base, unique):
    found = dict(map(tuple, posts.posts_split_random(spark, base).collect()))
    assert found.keys() == unique.keys() and set(found.values()) <= {"train", "test"}
    share = sum(v == "train" for v in found.values()) / len(found)
    assert abs(share - 0.8) < 5 * (0.16 / len(found)) ** 0.5


def test_latest_authors_and_daily_tags(spark, base, raw):
    timed = [e for e in brute.events(raw) if e["event_at"] is not None]
    latest = {}
    for e in sorted(timed, key=lambda e: (e["event_at"], e["received_at"], e["line_id"])):
        latest[e["author"][0]] = (*e["author"], e["event_at"])
    assert {r.screen_name: tuple(r) for r in feed.author_latest(spark, base).collect()} == latest
    seen = grouped(((e["event_at"].date(), t), e["original_id"]) for e in timed for t in {t.lower() for t in e["hashtags"]})
    assert {(r.day, r.tag): (r.sightings, r.posts) for r in feed.tag_daily_sightings(spark, base).collect()} == {
        k: (len(v), len(set(v))) for k, v in seen.items()}
