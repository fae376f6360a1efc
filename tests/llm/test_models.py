"""Learned models: exact counts against plain Python, and accuracy on rows that were held out.

All sentences are drawn from made-up vocabularies.
"""

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from likecast.llm import grades, interpolation, language


def lm_rows():
    draw = random.Random(1)
    after = {w: draw.sample(range(60), 3) for w in range(60)}
    rows = [(1, None), (2, ""), (3, "Never \t seen"), (4, "W1 w2 x W3")]
    for i in range(5, 305):
        at, said = draw.randrange(60), []
        for _ in range(draw.randint(1, 40)):
            said.append(f"w{at}")
            at = draw.choice(after[at])
        rows.append((i, " ".join(said)))
    return rows + rows[-1:]


def test_counts_and_base_scores_are_exact(spark):
    rows = lm_rows()
    tokens = lambda t: [w.lower() for w in (t or "").replace("\t", " ").split(" ") if w] + [None]
    seen = Counter(w for i, t in rows if i % 5 for w in tokens(t))
    total, types = sum(seen.values()), len(seen)
    want = {i: (i % 5 == 0, len(tokens(t)), sum(w in seen for w in tokens(t)), total,
                pytest.approx(sum(np.log10((seen[w] + 1) / (total + types + 1)) for w in tokens(t)))) for i, t in rows}
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, block string")
    got = interpolation.score_texts(docs, F.col("doc_id") % 5 == 0, block_chars=3000).collect()
    assert len(got) == len(rows)
    for r in got:
        assert tuple(r)[1:6] == want[r.doc_id]
    held = [r for r in got if r.held_out]
    assert sum(r.score for r in held) > 0.75 * sum(r.base_score for r in held)
    assert all(r.score < 0 for r in got)


def test_language_model_without_rows_or_training(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert interpolation.score_texts(docs.limit(0), F.lit(False)).count() == 0
    only = interpolation.score_texts(docs, F.lit(True)).first()
    assert (only.train_tokens, only.n_known, only.n_tokens) == (0, 0, 3)
    assert only.score == pytest.approx(0) and only.base_score == pytest.approx(0)


def test_mixture_weights_are_recovered():
    draw = np.random.default_rng(2)
    chances = np.exp(np.array([[8.0, 2.0, 0.0], [0.0, 4.0, 0.0], [4.0, 6.0, 0.0]]))
    chances[1, 0] = 0
    steps = np.array([[33, 9], [-1, 17], [17, 25]])
    weights = np.array([0.5, 0.3, 0.2])
    # Expected shares of each kind of token are proportional to how probable the mixture makes it.
    n = draw.multinomial(200_000, [0.5, 0.2, 0.3])
    bins = pd.DataFrame({"frequency": 3, "pair": steps[:, 0], "word": steps[:, 1], "n": n})
    found = interpolation.learn_weights(bins)[3]
    value = lambda w: (n * np.log(chances @ w)).sum()
    assert found.sum() == pytest.approx(1) and (found > 0).all()
    assert value(found) >= value(weights)
    assert all(value(found) >= value(w) - 20 for w in draw.dirichlet([1, 1, 1], 200))


def sentences(draw, stems, n):
    return " ".join(draw.choice(stems) + draw.choice(["", "s", "ing", "er"]) for _ in range(n))


def test_languages_of_held_out_texts(spark):
    draw = random.Random(6)
    letters = {"aa": "abcdefgh", "bb": "ghijklmn", "cc": "mnopqrst"}
    stems = {k: ["".join(draw.choices(v, k=draw.randint(2, 7))) for _ in range(200)] for k, v in letters.items()}
    rows = [(i, sentences(draw, stems[k], 12), k) for i, k in enumerate(random.Random(7).choices(list(stems), k=300))]
    model = language.fit_language_model(spark.createDataFrame(
        rows[:200] + [(900, None, "aa"), (901, "text", None), (902, "", "bb")], "doc_id long, text string, lang string"))
    assert model.languages == ["aa", "bb", "cc"]
    unseen = [(k, "".join(draw.choices(letters[k], k=9))) for k in letters for _ in range(30)]
    held = spark.createDataFrame([(t, k) for _, t, k in rows[200:]] + [(w, k) for k, w in unseen], "text string, lang string")
    got = held.select("lang", language.detect("text", model).alias("found")).collect()
    assert np.mean([r.lang == r.found.lang for r in got[:100]]) > 0.97
    assert np.mean([r.lang == r.found.lang for r in got[100:]]) > 0.85
    assert all(0 <= r.found.score <= 1 for r in got)


def test_texts_without_letters_are_undetermined(spark):
    docs = spark.createDataFrame([(1, "abc def", "aa"), (2, "xyz", "bb")], "doc_id long, text string, lang string")
    odd = spark.createDataFrame([(None,), ("",), ("12 34 !? ½ ² ①",), ("a ½",), ("abc " * 200_000,)], "text string")
    got = [r[0] for r in odd.select(language.detect("text", language.fit_language_model(docs))).collect()]
    assert [g.lang for g in got] == ["und", "und", "und", "aa", "aa"]
    untrained = odd.select(language.detect("text", language.fit_language_model(docs.limit(0)))).collect()
    assert {tuple(r[0]) for r in untrained} == {("und", 0.0)}


def test_new_words_are_scored_together():
    reads, draw = [], random.Random(9)

    class Counted(np.ndarray):
        def __getitem__(self, at):
            reads.append(at)
            return super().__getitem__(at)

    known = {"abc": 0, "straße": 1}
    grams = {g: i for i, g in enumerate(["a", "b", "ß", "½", "^a", "ab", "b$", "^ab", "bab", "aba", "ab$"], 2)}
    scores = np.log(np.random.default_rng(9).dirichlet([1, 1, 1], len(known) + len(grams))).astype(np.float32)

    def plain(word):
        if word in known:
            return scores[known[word]]
        for n in (3, 2, 1):
            marked = f"^{word}$" if n > 1 else word
            if rows := [grams[g] for i in range(len(marked) - n + 1) if (g := marked[i:i + n]) in grams]:
                return scores[rows].mean(0)
        return np.zeros(3)

    tokens = {"ABC,": ["abc"], "Straße-abc": ["straße", "abc"], "½": ["½"], "12_!": [], "": [], "zzz": ["zzz"], "a1b": ["a", "b"]}
    tokens |= {w: [w] for w in ("".join(draw.choices("abcz", k=draw.randint(1, 12))) for _ in range(500))}
    model = language.LanguageModel(["aa", "bb", "cc"], known, grams, scores.view(Counted), 3)
    got = language._score_tokens([t.encode() for t in tokens] + [b"\xff"], model)
    assert np.allclose(got, [sum(map(plain, words), np.zeros(3)) for words in tokens.values()] + [np.zeros(3)], atol=1e-5)
    assert len(reads) == 1


def test_grades_of_held_out_texts(spark):
    draw = random.Random(8)
    kinds = [["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(40)] for _ in range(3)]
    text = lambda g: " ".join(draw.choices(kinds[g], k=15) + draw.choices(sum(kinds, []), k=15))
    rows = [(i, text(i % 3), i % 3) for i in range(600)] + [(601, None, 0), (602, "", 2)]
    docs = spark.createDataFrame([r[:2] + ("x",) for r in rows], "doc_id long, text string, grade string")
    ratings = spark.createDataFrame([(i, g) for i, _, g in rows if i % 4] + [(None, 1), (5, None), (9999, 1)], "doc_id long, grade int")
    model = grades.fit_grades(docs, ratings)
    assert len(model.thresholds) == 2 and model.thresholds[0] <= model.thresholds[1]
    got = {r.doc_id: r.rated for r in docs.select("doc_id", grades.rate("text", model).alias("rated")).collect()}
    held = [(got[i], g) for i, _, g in rows[:600] if i % 4 == 0]
    assert np.mean([round(r.grade) == g for r, g in held]) > 0.9
    assert np.mean([(r.top >= 0.5) == (g == 2) for r, g in held]) > 0.93
    assert got[601] == got[602]


def test_grades_without_ratings_keep_everything(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    model = grades.fit_grades(docs, spark.createDataFrame([], "doc_id long, grade int"))
    assert {tuple(r[0]) for r in docs.select(grades.rate("text", model)).collect()} == {(0.0, 1.0)}
