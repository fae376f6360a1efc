"""The whole preparation of a small, made-up collection: every stage's decision shows in what the next one gets."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    draw, folder = random.Random(1), str(tmp_path_factory.mktemp("corpus"))
    good, bad = ([["".join(draw.choices("abcdefghijklmnoprstuvwz", k=6)) for _ in range(50)] for _ in range(2)])
    rows = [(i, " ".join(draw.choices(bad if i % 5 == 0 else good, k=60)), "en", f"src{i % 3}") for i in range(400)]
    rows += [(1000 + i, rows[i][1], "en", "src1") for i in range(1, 20)]
    rows += [(2000, None, "en", "src1"), (2001, "", None, None), (2002, "123 456", "en", "src2")]
    spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars long"
                          ).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 > 0), 0) for i in range(0, 400, 2)], "doc_id long, quality int, toxic int"
                          ).write.parquet(f"{folder}/labels.parquet")
    return folder


def test_every_stage_takes_effect(spark, base):
    docs = spark.read.parquet(f"{base}/documents.parquet")
    columns, left = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, base).cache()
        left.append({r[0] for r in docs.select("doc_id").collect()})
        assert docs.columns == columns or stage is corpus_pipeline.STAGES[-1][1]
    known, rated, single, mixed, packed = left
    assert {2000, 2001, 2002}.isdisjoint(known) and len(known) == 419
    assert all(i % 5 for i in rated if i < 1000) and len(rated) > 325
    assert not any(i >= 1000 for i in single) and single == {i for i in rated if i < 1000}
    assert mixed <= single and packed == mixed


def test_unclear_languages_go_and_clear_ones_are_named(spark):
    draw = random.Random(3)
    first, second = (["".join(draw.choices(letters, k=6)) for _ in range(50)] for letters in ("abcdefg", "stuvwxyz"))
    made = lambda words: " ".join(draw.choices(words, k=40))
    rows = [(i, made([first, second][i % 2]), ["aa", "bb"][i % 2]) for i in range(60)]
    rows += [(100, made(first), None), (101, made(second), "aa"), (102, "これは 別の 言語 です", None), (103, "h i j k", None)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lang string, found string")
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns
    got = {r["doc_id"]: r["lang"] for r in kept.collect()}
    assert got == {i: ["aa", "bb"][i % 2] for i in range(60)} | {100: "aa", 101: "bb"}


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    draw = random.Random(2)
    a, b, c, d = (" ".join(f"word{draw.randrange(10_000)}" for _ in range(60)) for _ in range(4))
    rows = [(1, a), (1, a), (1, a.upper()), (2, a), (1, b), (3, b), (None, b), (None, c), (None, c), (None, c.upper()), (4, d), (None, d)]
    left = corpus_pipeline.one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted((r.text.lower(), r.doc_id) for r in left) == sorted([(a, 1), (b, 1), (c, None), (d, 4)])


def test_run_writes_every_stage(spark, base):
    packed = corpus_pipeline.run(spark, base)
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 4096").count() == 0
    assert packed.count() > 0
