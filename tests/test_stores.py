"""Persisted tables: re-merging or reloading a batch changes nothing; order does not matter."""

from pyspark.sql import functions as F

from likecast.operators.dedupe import unique_posts as dedupe_posts
from likecast.plans import stores
from likecast.session import new_run_dir
from likecast.sources.feed import ingest_posts
from likecast.sources.tables import read_table


def _snapshot(df, cols):
    return sorted(tuple(r[c] if not isinstance(r[c], list) else tuple(r[c]) for c in cols) for r in df.collect())


def test_remerge_is_a_no_op(spark, small):
    lines = read_table(spark, small, "feed_lines")
    ids = sorted(r[0] for r in lines.select("batch_id").distinct().collect())
    table = stores.posts_table(spark, new_run_dir(spark, "merge_test"))
    stores.merge_feed_batches(lines, table, ids[:40])
    before = _snapshot(table.read(), ["id", "likes"])
    stores.merge_feed_batches(lines, table, ids[30:40])
    assert _snapshot(table.read(), ["id", "likes"]) == before


def test_merge_order_does_not_matter(spark, small):
    lines = read_table(spark, small, "feed_lines")
    ids = sorted(r[0] for r in lines.select("batch_id").distinct().collect())
    a = stores.posts_table(spark, new_run_dir(spark, "merge_test"))
    b = stores.posts_table(spark, new_run_dir(spark, "merge_test"))
    stores.merge_feed_batches(lines, a, ids, batches_per_merge=5)
    stores.merge_feed_batches(lines, b, list(reversed(ids)), batches_per_merge=50)
    assert _snapshot(a.read(), ["id", "likes"]) == _snapshot(b.read(), ["id", "likes"])


def test_compaction_does_not_change_the_table(spark, small):
    lines = read_table(spark, small, "feed_lines")
    ids = sorted(r[0] for r in lines.select("batch_id").distinct().collect())
    tables = []
    for every in (1, 3, 1000):
        t = stores.posts_table(spark, new_run_dir(spark, "merge_test"), compact_every=every)
        stores.merge_feed_batches(lines, t, ids, batches_per_merge=7)
        tables.append(t)
    assert tables[0].runs == [] and len(tables[2].runs) == -(-len(ids) // 7)
    want = _snapshot(dedupe_posts(ingest_posts(lines)), ["id", "likes", "text"])
    for t in tables:
        assert _snapshot(t.read(), ["id", "likes", "text"]) == want
    tables[2].compact()
    assert tables[2].runs == [] and _snapshot(tables[2].read(), ["id", "likes", "text"]) == want


def test_archive_reload_and_any_order(spark, small):
    lines = read_table(spark, small, "feed_lines")
    ids = sorted(r[0] for r in lines.select("batch_id").distinct().collect())
    out = new_run_dir(spark, "archive_test")
    for group in (ids[len(ids) // 2:], ids[:len(ids) // 2], ids[:10]):
        stores.archive_batches(lines.where(F.col("batch_id").isin(group)), f"{out}/posts", f"{out}/quarantine")
    got = stores.read_archive(spark, f"{out}/posts")
    once = new_run_dir(spark, "archive_test")
    stores.archive_batches(lines, f"{once}/posts", f"{once}/quarantine")
    cols = ["event_date", "line_id", "id", "likes"]
    assert _snapshot(got, cols) == _snapshot(stores.read_archive(spark, f"{once}/posts"), cols)
    assert got.count() == got.select("line_id").distinct().count()
    q = spark.read.parquet(f"{out}/quarantine")
    assert q.count() == spark.read.parquet(f"{once}/quarantine").count()


def test_a_table_opened_again_goes_on(spark):
    row = lambda i, likes: (i, likes, None, "text", [])
    schema = "id string, likes int, author string, text string, hashtags array<string>"
    path = new_run_dir(spark, "merge_test")
    stores.posts_table(spark, path, compact_every=3).merge(spark.createDataFrame([row("a", 1), row("b", 5)], schema))
    want = {"a": 1, "b": 5}
    for likes in range(2, 7):
        table = stores.posts_table(spark, path, compact_every=3)
        assert {r["id"]: r["likes"] for r in table.read().collect()} == want
        table.merge(spark.createDataFrame([row("a", likes), row(f"c{likes}", 0), row("b", 4)], schema))
        want |= {"a": likes, f"c{likes}": 0}
    assert {r["id"]: r["likes"] for r in stores.posts_table(spark, path).read().collect()} == want
