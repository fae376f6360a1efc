"""Phrases, token alignments and repeated passages against plain Python over made-up texts."""

import hashlib
import os
import random
import re
from bisect import bisect_left
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from likecast.llm import alignment, passages, phrases

WORDS = "the of and Star light harbour café grün über niño 日本 x1 a's <|end|> 1,5 don't".split()
ODD = ["", None, " ", "one", "tab\tand  two blanks", " leading", "trailing ", "line\nbreak\r\nends. Here", "a b  c", "▁ literal", "½ ² <s> </s>",
       "<|endoftext|> x", "é \U0001f642‍♀ \x1c x", "long " * 3000]


def texts(seed, count, length=40):
    """Made-up texts that share lines and copies, with odd ones among them."""
    rng = random.Random(seed)
    lines = [" ".join(rng.choices(WORDS, k=rng.randrange(5, 25))) for _ in range(6)]
    made = [rng.choice([" ", "\n"]).join(rng.choice([rng.choice(lines), " ".join(rng.choices(WORDS, k=rng.randrange(1, length)))])
                                          for _ in range(4)) for _ in range(count)]
    return made + made[:count // 5] + ODD


def table(spark, rows):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, lang, "x", i, "y") for i, t, lang in rows],
                                 "doc_id long, text string, lang string, key string, id long, mark string")


def plain_phrases(rows, least):
    n, f = Counter(), Counter()
    for _, text, lang in rows:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", low):
            words = re.findall("[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            f.update((lang or "und", tuple(words[i:j])) for i in range(len(words)) for j in range(i + 1, min(i + 4, len(words)) + 1))
    found = {k: a for k, a in f.items() if len(k[1]) > 1 and a >= least}
    held = {(lang, g[i:j]) for (lang, g), a in found.items() for i in range(len(g)) for j in range(i + 2, len(g) + 1)
            if j - i < len(g) and 100 * a >= 80 * f[lang, g[i:j]]}
    scored = {}
    for (lang, g), a in found.items():
        if (lang, g) not in held:
            score, k = min((2_000_000 * a // (f[lang, g[:k]] + f[lang, g[k:]]), k) for k in range(1, len(g)))
            scored.setdefault(lang, []).append((-score, -a, " ".join(g).encode(), f[lang, g[:k]], f[lang, g[k:]]))
    return {(lang, rank, g.decode(), -a, left, right, n[lang], -score) for lang, every in scored.items()
            for rank, (score, a, g, left, right) in enumerate(sorted(every)[:50], 1)}


@pytest.mark.parametrize("range_chars", [3000, 10 ** 9])
def test_phrases(spark, monkeypatch, range_chars):
    rows = [(i, t, [None, "en", "de"][i % 3]) for i, t in enumerate(texts(1, 700))]
    count = phrases.count_phrases
    monkeypatch.setattr(phrases, "count_phrases", lambda *args: count(*args, range_chars=range_chars))
    got = phrases.collocations(table(spark, rows), least=30, first=50)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert {tuple(r) for r in got.collect()} == plain_phrases(rows, 30)


def test_no_documents_have_no_phrases(spark):
    assert phrases.collocations(table(spark, [])).count() == 0
    assert phrases.collocations(table(spark, [(1, None, None), (2, "one two", "en")])).count() == 0


def test_automata_unite_like_counters():
    rng = random.Random(2)
    shards = [Counter(tuple(rng.choices(range(3), k=rng.randrange(1, 4))) for _ in range(40)) for _ in range(3)]
    automata = []
    for shard in shards:
        paths = sorted(g + (-1,) * (3 - len(g)) for g in shard)
        automata.append(phrases.build_automaton(np.array(paths), np.array([shard[tuple(x for x in p if x >= 0)] for p in paths])))
    whole, want = phrases.unite(automata, 3), Counter()
    for shard in shards:
        for gram, times in shard.items():
            want.update({gram[:k]: times for k in range(1, len(gram) + 1)})
    got, before = {}, [()]
    for labels, parents, weights in zip(whole.labels, whole.parents, whole.weights):
        before = [before[p] + (int(x),) for x, p in zip(labels, parents)]
        got |= dict(zip(before, weights.tolist()))
    assert got == dict(want)


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ["TOKENIZER_DIR"]
    return [os.path.join(folder, n) for n in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model", "byte_bpe_50k.json")]


def test_a_large_vocabulary_is_aligned_once(vocabularies):
    words = alignment.WordAligner(*vocabularies[:2])
    parts = [{f"{name}{i}": i for i in range(60_000)} for name in "abcd"]
    for part in parts:
        words.learn(part)
    words.second = None  # a word that is not known any more could not be tokenised
    words.learn(parts[0])
    assert words["a1"][1:3] != (0, 0)


def plain_alignment(text, first, second, first_bytes, second_bytes):
    """(groups as text, token counts, links) of one text, by character offsets; None without tokens."""
    if not text:
        return None
    a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
    parts = [[first_bytes[i] for i in a], [second_bytes[i] for i in b]]
    if any(b"".join(p) != (" " + text).encode() for p in parts):
        return None
    ends = [[sum(map(len, p[:i + 1])) for i in range(len(p))] for p in parts]
    shared = sorted(set(ends[0]) & set(ends[1]))
    groups = [[[], []] for _ in shared]
    for side, ids in enumerate((a, b)):
        for i, end in zip(ids, ends[side]):
            groups[bisect_left(shared, end)][side].append(str(i))
    spans = [[(e - len(x), e, i) for x, e, i in zip(p, es, ids)] for p, es, ids in zip(parts, ends, (a, b))]
    links = [(i, j) for low, high, i in spans[0] for start, stop, j in spans[1] if start < high and low < stop]
    return ";".join(",".join(x) + "|" + ",".join(y) for x, y in groups), len(a), len(b), len(shared), links


def test_alignment(spark, vocabularies):
    rank_file, piece_file, json_file = vocabularies
    known = alignment.WordAligner(rank_file, piece_file)
    first, second = Tokenizer.from_file(json_file), sentencepiece.SentencePieceProcessor(model_file=piece_file)
    first.encode_special_tokens = True
    first_bytes = [known.first.decode_single_token_bytes(i) for i in range(len(known.first_sizes))]
    rows = [(i, t[:400] if t else t, "en") for i, t in enumerate(texts(3, 60))]
    plain = {i: plain_alignment(t, first, second, first_bytes, known.second_bytes) for i, t, _ in rows}
    pairs = Counter(pair for p in plain.values() if p for pair in set(p[4]))
    top = Counter()
    for (a, _), n in pairs.items():
        top[a] = max(top[a], n)
    want = {(i, *((0,) * 6 + ("",) if p is None else (
        p[1], p[2], p[3], len(p[4]), sum(pairs[x] == top[x[0]] for x in p[4]), sum(pairs[x] for x in p[4]),
        hashlib.sha256(p[0].encode()).hexdigest()))) for i, p in plain.items()}
    got = alignment.align_tokens(table(spark, rows), rank_file, piece_file, bucket_chars=1000)
    assert {tuple(r) for r in got.collect()} == want
    assert sum(p is None for p in plain.values()) >= 3
    assert alignment.align_tokens(table(spark, []), rank_file, piece_file).count() == 0


def plain_removal(rows):
    first, found = {}, {}
    split = {i: re.findall("[^\x20\x09-\x0D]+", t or "") for i, t, _ in rows}
    for i, words in sorted(split.items()):
        for j in range(len(words) - 12):
            first.setdefault(tuple(words[j:j + 13]), i)
    for i, words in split.items():
        gone = {k for j in range(len(words) - 12) if first[tuple(words[j:j + 13])] < i for k in range(j, j + 13)}
        found[i] = len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone).encode()
    return found


@pytest.mark.parametrize("bucket_chars", [2000, 10 ** 9])
def test_repeated_passages(spark, monkeypatch, bucket_chars):
    rows = [(i, t, "en") for i, t in enumerate(texts(4, 400, 60))]
    random.Random(5).shuffle(rows)
    search = passages.repeated_passages
    monkeypatch.setattr(passages, "repeated_passages", lambda *args: search(*args, bucket_chars=bucket_chars))
    got = passages.without_repeats(table(spark, rows).repartition(5)).collect()
    want = plain_removal(rows)
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], bytes(r["kept"])) for r in got} == want and len(got) == len(want)
    assert any(0 < gone < n for n, gone, _ in want.values())


def test_windows_with_equal_hashes_are_told_apart(monkeypatch):
    tokens, owner = np.array([1, 2, 3, 0, 1, 2, 4, 0, 1, 2, 3, 0]), np.array([5, 5, 5, 5, 6, 6, 6, 6, 7, 7, 7, 7])
    monkeypatch.setattr(passages, "_run_hashes", lambda words, length: np.zeros(len(words) - length + 1, np.uint64))
    assert passages._shared(tokens, owner, 3).tolist() == [8]


def test_passages_of_rows_without_a_key_or_with_a_repeated_one(spark):
    line = " ".join(f"w{i}" for i in range(20))
    rows = [(None, line, "en"), (7, line, "en"), (7, line, "en"), (7, "else " + line, "en"), (9, None, "en")]
    got = sorted((r["doc_id"] or 0, r["n_words"], r["n_removed"]) for r in passages.without_repeats(table(spark, rows)).collect())
    assert got == [(0, 20, 20), (7, 20, 0), (7, 20, 0), (7, 21, 0), (9, 0, 0)]
    assert passages.without_repeats(table(spark, [])).count() == 0
