"""Conversations of posts against a plain search over the same lines."""

import json

from likecast.operators.threads import quote_links, threads
from likecast.plans import feed


def plain_threads(values):
    """{post: (thread, posts)}, by merging groups of ids link by link."""
    group = {}

    def visit(post):
        for key in ("retweeted_status", "quoted_status"):
            inner = post.get(key)
            if not isinstance(inner, dict):
                continue
            ends = post.get("id_str"), inner.get("id_str")
            if key == "quoted_status" and all(isinstance(e, str) for e in ends) and ends[0] != ends[1]:
                merged = group.get(ends[0], {ends[0]}) | group.get(ends[1], {ends[1]})
                group.update(dict.fromkeys(merged, merged))
            visit(inner)

    for value in values:
        try:
            post = json.loads(value)
        except ValueError:
            continue
        if isinstance(post, dict):
            visit(post)
    return {post: (min(ids, key=str.encode), len(ids)) for post, ids in group.items()}


def test_threads_follow_quotes_at_any_depth(spark):
    post = lambda i, **inner: {"id_str": i, **inner}
    made_up = [
        post("b", quoted_status=post("a")), post("c", quoted_status=post("b")),
        post("x", retweeted_status=post("d", quoted_status=post("e", quoted_status=post("f")))),
        post("g", quoted_status=post("g")), post("h", quoted_status={}), post(7, quoted_status=post("i")),
        post("j", quoted_status=None), post("k", quoted_status="l"), post("é", quoted_status=post("z")), post("m"), [post("n", quoted_status=post("o"))],
    ]
    values = [json.dumps(p) for p in made_up] + [json.dumps(made_up[0]), '{"id_str": "p", "quoted_status": {"id_str": "q"}} x', ""]
    lines = spark.createDataFrame([(v,) for v in values], "value string")
    got = {r["post_id"]: (r["thread_id"], r["posts"]) for r in threads(quote_links(lines)).collect()}
    assert got == plain_threads(values)
    assert got["c"] == ("a", 3) and got["d"] == ("d", 3) and got["é"] == ("z", 2) and len(got) == 8
    assert threads(quote_links(lines.limit(0))).count() == 0


def test_threads_of_a_feed(spark, small):
    values = [r["value"] for r in feed.feed_lines(spark, small).collect()]
    got = feed.quote_threads(spark, small).collect()
    assert {r["post_id"]: (r["thread_id"], r["posts"]) for r in got} == plain_threads(values)
    assert len(got) == len({r["post_id"] for r in got}) > 0
