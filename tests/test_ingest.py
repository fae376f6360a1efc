import json

import pytest
from pyspark.sql import functions as F

from likecast.sources.feed import ingest_posts, parse_lines, quarantine_lines, reject_reason_counts, reject_reasons
from likecast.sources.tables import read_table
from reference_ingest import ingest, kind_of, reject_reason

# Made-up posts and accounts for the ingest cases below.
USER = {"screen_name": "u1", "followers_count": 10, "friends_count": 2, "listed_count": 0,
        "favourites_count": 3, "statuses_count": 4, "verified": False}


def post(**over):
    p = {"id_str": "1", "text": "hello", "favorite_count": 5, "entities": {"hashtags": [{"text": "Data"}]},
         "user": dict(USER)}
    p.update(over)
    return p


def rt(p, **extra):
    return json.dumps({"retweeted_status": p, **extra})


VALID = rt(post())
CASES = [
    ("valid retweet", VALID, ("1", 5)),
    ("valid quote", json.dumps({"quoted_status": post(id_str="2")}), ("2", 5)),
    ("both keys", json.dumps({"retweeted_status": post(id_str="3"), "quoted_status": post(id_str="4")}), ("3", 5)),
    ("retweet of a quote", rt(post(id_str="5", quoted_status=post(id_str="6"))), ("5", 5)),
    ("valid retweet, invalid quote", rt(post(id_str="7"), quoted_status={}), ("7", 5)),
    ("empty hashtags", rt(post(entities={"hashtags": []})), ("1", 5)),
    ("fractional likes", rt(post(favorite_count=7.9)), ("1", 7)),
    ("huge likes", rt(post(favorite_count=3e10)), ("1", 2147483647)),
    ("duplicate key", VALID.replace('"favorite_count": 5', '"favorite_count": 5, "favorite_count": 9'), ("1", 9)),
    ("plain post", json.dumps(post()), None),
    ("null retweet", json.dumps({"retweeted_status": None, "quoted_status": post()}), None),
    ("empty retweet", json.dumps({"retweeted_status": {}, "quoted_status": post()}), None),
    ("empty line", "", None),
    ("closing bracket", VALID + "]", None),
    ("closing bracket and text", VALID + "] x", None),
    ("closing bracket and a number", VALID + "],[1", None),
    ("closing bracket and an envelope", VALID + "]," + VALID, None),
    ("comma and a number", VALID + ",0", None),
    ("white space around", " \t" + VALID + "\r\n ", ("1", 5)),
    ("blank line", "   ", None),
    ("truncated", VALID[:-1], None),
    ("inside an array", "[" + VALID + "]", None),
    ("trailing garbage", VALID + " x", None),
    ("two envelopes", VALID + "," + VALID, None),
    ("byte-order mark", "﻿" + VALID, None),
    ("full_text", rt({k: v for k, v in post(full_text="hi").items() if k != "text"}), None),
    ("numeric id_str", rt(post(id_str=1)), None),
    ("string likes", rt(post(favorite_count="5")), None),
    ("null likes", rt(post(favorite_count=None)), None),
    ("no hashtags key", rt(post(entities={})), None),
    ("hashtag without text", rt(post(entities={"hashtags": [{"indices": [1, 2]}]})), None),
    ("verified as string", rt(post(user={**USER, "verified": "true"})), None),
    ("negative counter", rt(post(user={**USER, "friends_count": -1})), ("1", 5)),
    ("white space around", "\t " + VALID + " \r\n", ("1", 5)),
]


@pytest.mark.parametrize("name,value,expected", CASES, ids=[c[0] for c in CASES])
def test_ingest_case(spark, name, value, expected):
    lines = spark.createDataFrame([(1, 1, value)], "line_id BIGINT, batch_id BIGINT, value STRING")
    rows = ingest_posts(lines).collect()
    got = (rows[0]["id"], rows[0]["likes"]) if rows else None
    assert got == expected
    assert (ingest(value) is not None) == (expected is not None)


def test_text_is_unescaped_and_kept(spark):
    value = rt(post(text="  Ça\nva 👋  ", entities={"hashtags": [{"text": "ΚΑΛΟΣ"}, {"text": "kalos"}]}))
    lines = spark.createDataFrame([(1, value)], "line_id BIGINT, value STRING")
    row = ingest_posts(lines).first()
    assert row["text"] == "  Ça\nva 👋  "
    assert row["hashtags"] == ["ΚΑΛΟΣ", "kalos"]


def _spark_rows(df):
    return sorted((r["line_id"], r["id"], r["text"], tuple(r["author"]), tuple(r["hashtags"]), r["likes"])
                  for r in df.collect())


@pytest.mark.parametrize("which", ["small", "odd"])
def test_ingest_matches_plain_python(spark, request, which):
    base = request.getfixturevalue(which)
    lines = read_table(spark, base, "feed_lines")
    expected = []
    for r in lines.select("line_id", "value").collect():
        p = ingest(r["value"])
        if p is not None:
            expected.append((r["line_id"], p[0], p[1], tuple(p[2]), tuple(p[3]), p[4]))
    assert _spark_rows(ingest_posts(lines)) == sorted(expected)
    assert quarantine_lines(lines).count() + len(expected) == lines.count()


def test_kinds_match_plain_python(spark, small):
    lines = read_table(spark, small, "feed_lines")
    got = {r["line_id"]: r["kind"] for r in parse_lines(lines).select("line_id", "kind").collect()}
    want = {r["line_id"]: kind_of(r["value"])[0] for r in lines.select("line_id", "value").collect()}
    assert got == want


def test_event_time_parse(spark):
    from likecast.functions.time import parse_created_at
    df = spark.createDataFrame([("Fri Mar 27 10:53:04 +0000 2026",), ("Fri Mar 27 12:53:04 +0200 2026",),
                                ("Mar 27 10:53:04 +0000 2026",), ("garbage",), (None,)], "t STRING")
    got = [r[0] for r in df.select(parse_created_at(F.col("t"))).collect()]
    assert str(got[0]) == "2026-03-27 10:53:04" and got[1] == got[0]
    assert got[2:] == [None, None, None]


def test_reject_reason_of_each_case(spark):
    rows = [(i, value) for i, (_, value, _) in enumerate(CASES)]
    lines = spark.createDataFrame(rows, "line_id BIGINT, value STRING")
    got = {r["line_id"]: r["reason"] for r in reject_reasons(lines).collect()}
    want = {i: reject_reason(value) for i, value in rows if reject_reason(value) is not None}
    assert got == want
    assert got[CASES.index(next(c for c in CASES if c[0] == "plain post"))] == "no_original"
    assert got[CASES.index(next(c for c in CASES if c[0] == "verified as string"))] == "verified"
    assert set(got) == {i for i, (_, _, expected) in enumerate(CASES) if expected is None}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_reject_reasons_match_plain_python(spark, request, which):
    lines = read_table(spark, request.getfixturevalue(which), "feed_lines")
    want = sorted((r["line_id"], reject_reason(r["value"])) for r in lines.select("line_id", "value").collect()
                  if reject_reason(r["value"]) is not None)
    reasons = reject_reasons(lines)
    assert sorted((r["line_id"], r["reason"]) for r in reasons.collect()) == want
    assert reasons.count() == quarantine_lines(lines).count()
    counts = {(r["reason"]): (r["rows"], r["lines"]) for r in reject_reason_counts(reasons).collect()}
    for reason in {w[1] for w in want}:
        ids = [w[0] for w in want if w[1] == reason]
        assert counts[reason] == (len(ids), len(set(ids)))
