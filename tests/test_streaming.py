"""Streams count a line once, however late it or its copy arrives, and go on after an end of input."""

import json
from datetime import datetime, timedelta

from likecast.session import new_run_dir
from likecast.sources.feed import FEED_SCHEMA
from likecast.streaming import feed as streams

START = datetime(2026, 3, 2)


def line(number, day, delivered):
    """A made-up retweet, sent on one day of the feed and delivered on another."""
    user = dict(screen_name="ann", followers_count=1, friends_count=1, listed_count=1, favourites_count=1, statuses_count=1, verified=False)
    original = dict(id_str="1", text="hi", favorite_count=3, entities={"hashtags": [{"text": "Tag"}]}, user=user)
    sent = START + timedelta(days=day)
    value = json.dumps(dict(created_at=sent.strftime("%a %b %d %H:%M:%S +0000 %Y"), user=user, retweeted_status=original))
    return number, delivered * 24, START + timedelta(days=delivered), value


def run(spark, start, parts, after=lambda out: None):
    root = new_run_dir(spark, "stream_test")
    for rows in parts:
        spark.createDataFrame(rows, FEED_SCHEMA).write.mode("append").parquet(f"{root}/landing")
        start(streams.read_feed_stream(spark, f"{root}/landing"), f"{root}/out", f"{root}/checkpoint").awaitTermination()
        after(f"{root}/out")
    return f"{root}/out"


def test_late_lines_and_late_copies(spark):
    parts = [[line(1, 20, 20), line(2, 20, 20), line(2, 20, 20)], [line(3, 2, 2), line(1, 20, 20)], [line(3, 2, 2), line(4, 2, 21)]]
    got = streams.read_tag_hourly(spark, run(spark, streams.start_tag_hourly, parts)).collect()
    assert {((r["hour"] - START).days, r["tag"], r["sightings"]) for r in got} == {(20, "tag", 2), (2, "tag", 2)}


def test_copies_in_a_later_delivery_batch_add_nothing(spark):
    parts = [[line(1, 1, 1), line(2, 1, 1), line(2, 1, 2)], [line(1, 1, 2), line(3, 1, 2)], [line(1, 1, 9), line(3, 1, 9)]]
    tags = streams.read_tag_hourly(spark, run(spark, streams.start_tag_hourly, parts)).collect()
    assert [r["sightings"] for r in tags] == [3]
    out = run(spark, streams.start_hourly_shares, parts)
    streams.finish_hourly_shares(spark, out)
    assert [r["retweets"] for r in streams.read_hourly_shares(spark, out).collect()] == [3]


def test_hours_closed_at_an_end_of_input_are_not_written_again(spark):
    parts = [[line(1, 1, 1), line(2, 1, 1)], [line(3, 5, 5)], [line(4, 9, 9)]]
    out = run(spark, streams.start_hourly_shares, parts, lambda out: streams.finish_hourly_shares(spark, out))
    assert sorted(((r["hour"] - START).days, r["retweets"]) for r in streams.read_hourly_shares(spark, out).collect()) == [(1, 2), (5, 1), (9, 1)]
