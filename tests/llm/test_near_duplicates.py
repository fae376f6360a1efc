"""Near-duplicate operators against plain pairwise comparison of small, made-up rows."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from likecast.llm import simhash, spots, vectors
from likecast.operators.components import connected_components


def components(ids, linked):
    """The smallest id that every id reaches over the pairs for which ``linked`` holds."""
    low = {i: i for i in ids}
    pairs = [(a, b) for a, b in combinations(sorted(low), 2) if linked(a, b)]
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            least = min(low[a], low[b])
            changed |= low[a] != least or low[b] != least
            low[a] = low[b] = least
    return low


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(1, 40)]
    star = [(100, i) for i in range(101, 160)]
    links = chain + star + [(7, 7), (None, 3), (200, 201), (201, 200)]
    random.Random(1).shuffle(links)
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "x long, y long"), "x", "y").collect()))
    assert found == ({i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 160)} | {200: 200, 201: 200})


def test_no_links_give_no_components(spark):
    assert connected_components(spark.createDataFrame([], "x long, y long"), "x", "y").count() == 0


def test_size_estimates_of_components_stay_small(spark, capsys):
    """Sizes beyond any table have an exponent in the plan; many passes once made them numbers of many megabytes."""
    connected_components(spark.range(40).selectExpr("id AS x", "id + 1 AS y"), "x", "y").explain("cost")
    plan = capsys.readouterr().out
    assert "sizeInBytes=" in plan and "E+" not in plan


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_fingerprint_links_join_all_that_are_close(spark, radius):
    draw = random.Random(radius)
    prints = set()
    for _ in range(12):
        at = draw.getrandbits(64)
        for _ in range(6):
            prints.add(at)
            for _ in range(draw.randint(1, radius + 1)):
                at ^= 1 << draw.randrange(64)
    prints = dict(enumerate(sorted(prints)))
    signed = [(i, p - (1 << 64) if p >> 63 else p) for i, p in prints.items()]
    links = simhash.fingerprint_links(spark.createDataFrame(signed, "id long, fingerprint long"), radius)
    pairs = {tuple(sorted(r)) for r in links.collect()}
    close = lambda a, b: (prints[a] ^ prints[b]).bit_count() <= radius
    assert all(close(a, b) for a, b in pairs)
    assert components(prints, lambda a, b: (a, b) in pairs) == components(prints, close)


def plain_simhash(text, shingle=3):
    found = "".join(c.lower() if c.isascii() else c for c in text or "").translate(
        {ord(c): " " for c in "\t\n\v\f\r"}).split(" ")
    found = [w for w in found if w]
    if not found:
        return 0
    runs = [" ".join(found[i:i + shingle]) for i in range(max(1, len(found) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_documents(spark):
    draw = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    base = draw.choices(words, k=400)
    texts = [None, "", " \n ", "One", "one", "Two words ÄB", " ".join(base), " ".join(base).upper()]
    for _ in range(12):
        copy = list(base)
        copy[draw.randrange(400)] = "changed"
        texts.append(" ".join(copy))
    texts += [" ".join(draw.choices(words, k=50)) for _ in range(10)] + [" ".join(base * 60)]
    rows = [(i, t, "x", -1) for i, t in enumerate(texts, 5)]
    docs = spark.createDataFrame(rows + rows[:1] + [(None, "no id", "x", 0)],
                                 "doc_id long, text string, fingerprint string, component_id long")
    got = simhash.near_duplicates(docs).collect()
    want = {i: plain_simhash(t) for i, t, *_ in rows}
    parts = components(want, lambda a, b: (want[a] ^ want[b]).bit_count() <= 2)
    assert len(got) == len(rows) + 2
    assert {(r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in got if r.doc_id is not None} == {
        (i, want[i], parts[i]) for i in want}
    assert len(set(parts.values())) < len(parts) - 3
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_vectors_against_all_pairs(spark):
    draw = np.random.default_rng(4)
    rows = []
    for label in range(3):
        centres = draw.normal(size=(20, 16))
        rows += [(label, (c + draw.normal(size=16) * 0.07).tolist()) for c in np.repeat(centres, 15, 0)]
    rows += [(0, rows[0][1]), (0, [x * 1e200 for x in rows[0][1]]), (1, rows[0][1]), (None, rows[0][1]), (0, None), (0, []),
             (0, [0.0] * 16), (0, [None] + rows[0][1][1:]), (0, [float("nan")] * 16), (0, [float("inf")] * 16), (0, rows[0][1][:8])]
    rows += [(0, rows[5][1])] * 100  # one very common vector
    order = draw.permutation(len(rows)).tolist()
    table = [(i, rows[at][0], rows[at][1], "x") for i, at in enumerate(order)]

    unit = {}
    for i, label, v, _ in table:
        if label is not None and v and None not in v and np.isfinite(v).all() and np.any(v):
            scaled = np.array(v) / np.abs(v).max()
            unit[i] = label, scaled / np.linalg.norm(scaled)
    near = lambda a, b: (a in unit and b in unit and unit[a][0] == unit[b][0] and len(unit[a][1]) == len(unit[b][1])
                         and unit[a][1] @ unit[b][1] >= 0.98)
    ids = [t[0] for t in table]
    parts = components(ids, near)
    want = {(i, sum(near(i, j) for j in ids if j != i), parts[i], parts[i] == i) for i in ids}

    df = spark.createDataFrame(table, "vec_id long, label int, embedding array<double>, component_id string")
    assert {tuple(r) for r in vectors.near_duplicates(df.union(df.limit(3)), block_rows=40).collect()} == want
    assert max(w[1] for w in want) > 3
    assert vectors.near_duplicates(df.limit(0)).count() == 0


def spot_set(text, chain=2):
    """The signatures of a text whose words are parted by single spaces."""
    words, found = text.lower().split(), set()
    for i, word in enumerate(words):
        after = [w for w in words[i + 1:] if w not in spots.ANCHORS][:chain]
        if word in spots.ANCHORS and len(after) == chain:
            found.add((word, *after))
    return found or {tuple(words)}


def test_spot_signatures_and_components(spark):
    draw = random.Random(5)
    words = [f"word{i}" for i in range(500)] + ["the", "is", "a", "und", "la"] * 40
    texts = ["", "short text", "the end", "the the the the", "the " * 40 + "old " + "is " * 30 + "house and garden",
             "the old house"]
    for _ in range(8):
        base = draw.choices(words, k=150)
        for _ in range(4):
            texts.append(" ".join(base))
            for _ in range(draw.randint(1, 4)):
                base = list(base)
                base[draw.randrange(150)] = f"new{draw.random()}".replace(".", "")
    texts.append(texts[7].upper())
    sets = [spot_set(t) for t in texts]
    jaccard = lambda a, b: len(sets[a] & sets[b]) / len(sets[a] | sets[b])
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, found string")

    signed = docs.select("doc_id", spots.signatures("text").alias("s")).cache()
    pairs = signed.alias("a").join(signed.alias("b"), F.col("a.doc_id") < F.col("b.doc_id")).select(
        "a.doc_id", "b.doc_id", spots.likeness(F.col("a.s"), F.col("b.s"))).collect()
    assert all(value == pytest.approx(jaccard(a, b)) for a, b, value in pairs)

    want = components(range(len(texts)), lambda a, b: jaccard(a, b) >= 0.8)
    got = dict(map(tuple, spots.near_duplicates(docs).collect()))
    assert got == want and 12 < len(set(want.values())) < len(texts)
    assert spots.near_duplicates(docs.limit(0)).count() == 0


def test_equal_texts_have_equal_fingerprints_and_nulls_are_empty(spark):
    docs = spark.createDataFrame([(None,), ("",), ("The old house is very old",), ("the old, house IS very old!",)], "text string")
    a, b, c, d = (r[0] for r in docs.select(spots.fingerprint(spots.signatures("text"))).collect())
    assert a == b and c == d and a != c


def test_large_groups_of_similar_signature_sets_link_as_if_compared_pair_by_pair(spark):
    rng = random.Random(5)
    cores = [[rng.getrandbits(60) for _ in range(30)] for _ in range(3)]
    sets = [set(rng.sample(core, rng.randint(23, 30))) | {rng.getrandbits(60) for _ in range(rng.randint(0, 3))}
            for core in cores for _ in range(40)]
    want = components(range(len(sets)), lambda i, j: len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]))
    signed = spark.createDataFrame([(i, sorted(s)) for i, s in enumerate(sets)], "id long, found array<bigint>")
    named = signed.select("id", spots.set_name("found").alias("name"))
    assert 3 < len(set(want.values())) < len(sets)
    for pivots, turns in [(1, 1), (32, 2)]:
        got = named.join(spots.linked_sets(signed, 0.8, pivots, turns), "name").select("id", "component_id").collect()
        assert dict(map(tuple, got)) == want
