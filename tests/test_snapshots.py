"""Snapshot jobs against their DuckDB statements, on the small and the odd tables."""

import duckdb
import pytest

from likecast.plans import snapshots as sp
from likecast.plans import snapshots_sql as sq

CASES = [
    (sp.snapshot_validate, sq.SNAPSHOT_VALIDATE_SQL),
    (sp.clean_snapshots, sq.SNAPSHOT_CLEAN_SQL),
    (sp.snapshot_latest, sq.SNAPSHOT_LATEST_SQL),
    (sp.snapshot_like_growth, sq.SNAPSHOT_LIKE_GROWTH_SQL),
    (sp.snapshot_unique_posts, sq.SNAPSHOT_UNIQUE_POSTS_SQL),
    (sp.post_likes_versions, sq.POST_LIKES_VERSIONS_SQL),
]


def _norm(v):
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def duck(base, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW post_snapshots AS SELECT * FROM read_parquet('{base}/post_snapshots.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, sorted((tuple(_norm(v) for v in row) for row in rel.fetchall()), key=repr)


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_snapshot_job_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    cols, want = duck(base, sql)
    got = sorted((tuple(_norm(v) for v in r) for r in job(spark, base).select(*cols).collect()), key=repr)
    assert got == want


def test_upsert_equals_latest(spark, small):
    got = sorted(tuple(_norm(v) for v in r) for r in sp.snapshot_upsert(spark, small).collect())
    want = sorted(tuple(_norm(v) for v in r) for r in sp.snapshot_latest(spark, small).collect())
    assert got == want


def test_author_versions_alternate(spark):
    from datetime import datetime, timedelta
    from likecast.operators.segments import versions
    t0 = datetime(2026, 3, 2)
    # Made-up profile polls: a value that returns after a change starts a new version.
    vals = [5, 5, 6, 5, 5]
    rows = [("acct", t0 + timedelta(hours=30 * i), i, v) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, sid bigint, v int")
    got = sorted((r["version"], r["v"], r["polls"]) for r in versions(df, ["k"], "ts", "sid", ["v"]).collect())
    assert got == [(1, 5, 2), (2, 6, 1), (3, 5, 2)]
