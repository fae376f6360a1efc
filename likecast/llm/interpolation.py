"""Score texts with an interpolated bigram model: maximum-likelihood estimates of each order, mixed with weights
that depend on how often the context was seen and are learned on documents that the estimates leave out.

Tokens and bigrams are 64-bit hashes. Documents are dealt to blocks by their key. Every block asks once for each
different n-gram it holds, in packed arrays: the n-grams are dealt by hash, counted over all blocks, and the
counts go back to the blocks that asked. So a frequent n-gram costs a row per block, not per occurrence, and no
task or driver holds the whole vocabulary.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from likecast.llm.words import text_bytes, words
from likecast.session import new_run_dir

HELD_OUT, COUNTED, TUNING = 0, 1, 2
END = np.uint64(1)
FREQUENCY_CLASSES = 64
BIN = 0.25


class _Hashes(dict):
    """Odd 64-bit hashes of words; bigrams get even ones."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 400_000:
            self.clear()
        found = self[word] = xxhash.xxh64_intdigest(word) | 1
        return found


def _ngrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The different n-grams of a block, sorted; the places of every token, its context and its bigram among them;
    and the number of tokens of each text. A text ends with an end token, which is also the context of its start."""
    hashes, parts, sizes = _Hashes(), [], []
    for text in texts:
        found = words(text)
        parts += [np.fromiter(map(hashes.__getitem__, found), np.uint64, len(found)), np.array([END])]
        sizes.append(len(found) + 1)
    tokens = np.concatenate(parts)
    contexts = np.concatenate([[END], tokens[:-1]])
    mixed = contexts * np.uint64(0x9E3779B97F4A7C15) + tokens
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    pairs = (mixed ^ (mixed >> np.uint64(32))) & ~np.uint64(1)
    grams, places = np.unique(np.concatenate([tokens, pairs, [END]]), return_inverse=True)
    token, pair = places[:len(tokens)], places[len(tokens):-1]
    return grams, token, np.concatenate([places[-1:], token[:-1]]), pair, np.array(sizes)


def _packed(grams: np.ndarray) -> bytes:
    """Sorted hashes as differences, byte plane by byte plane, which compresses the high bytes away."""
    return np.diff(grams, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel().cumsum(dtype=np.uint64)


def _narrow(counts: np.ndarray) -> tuple[bytes, int]:
    """Counts in the narrowest unsigned numbers that hold them, and the bytes of each."""
    kind = np.min_scalar_type(int(counts.max(initial=0)))
    return counts.astype(kind).tobytes(), kind.itemsize


def _wide(rows: pd.DataFrame) -> list[np.ndarray]:
    return [np.frombuffer(c, f"u{w}").astype(np.int64) for c, w in zip(rows["counts"], rows["width"])]


def _ask(buckets: int):
    """Per block and bucket of n-grams: the n-grams and how often the block adds to their counts."""
    def ask(block: pd.DataFrame) -> pd.DataFrame:
        grams, token, _, pair, _ = _ngrams(block["text"].tolist())
        role = int(block["role"].iloc[0])
        counts = np.bincount(np.concatenate([token, pair]), minlength=len(grams)) * (role != HELD_OUT)
        bucket = ((grams >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
        cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
        ends = np.append(cuts[1:], len(grams))
        packed, width = zip(*[_narrow(counts[a:b]) for a, b in zip(cuts, ends)])
        return pd.DataFrame({"bucket": bucket[cuts], "block": block["block"].iloc[0], "role": role,
                             "grams": [_packed(grams[a:b]) for a, b in zip(cuts, ends)], "counts": packed, "width": width})
    return ask


def _answer(asked: pd.DataFrame) -> pd.DataFrame:
    """Counts over all blocks, in each block's order. Tuning blocks also get the counts without any tuning document.
    The rows of block -1 hold the bucket's tokens and different words, with and without those documents."""
    sizes = [len(g) // 8 for g in asked["grams"]]
    known, places = np.unique(np.concatenate([_unpacked(x) for x in asked["grams"]]), return_inverse=True)
    counts = np.concatenate(_wide(asked))
    tuning = np.repeat(asked["role"].to_numpy() == TUNING, sizes)
    word = (known & np.uint64(1)).astype(bool)
    rows = []
    for left_out, part in ((False, np.ones_like(tuning)), (True, ~tuning)):
        total = np.bincount(places, counts * part, len(known)).astype(np.int64)
        found = np.split(total[places], np.cumsum(sizes)[:-1])
        rows += [(block, left_out, *_narrow(f), 0, 0) for block, role, f in zip(asked["block"], asked["role"], found)
                 if role == TUNING or not left_out]
        rows.append((-1, left_out, b"", 1, total[word].sum(), (total[word] > 0).sum()))
    return pd.DataFrame(rows, columns=["block", "left_out", "counts", "width", "tokens", "types"]).assign(
        bucket=asked["bucket"].iloc[0])


def _estimates(texts: pd.DataFrame, answers: pd.DataFrame, tokens: int, types: int):
    """Per token of a block: its count, the context's frequency class, and its probability by bigram, word and
    uniform estimates; and the number of tokens per text."""
    _, token, context, pair, sizes = _ngrams(texts["text"].tolist())
    counts = np.concatenate(_wide(answers.sort_values("bucket")))
    seen = counts[context]
    uniform = np.full(len(token), 1 / (types + 1))
    chances = np.stack([counts[pair] / np.maximum(seen, 1), counts[token] / tokens if tokens else uniform, uniform])
    return counts[token], np.ceil(np.log2(seen + 1)).astype(np.int64), chances, sizes


def learn_weights(bins: pd.DataFrame, rounds: int = 100) -> np.ndarray:
    """Mixture weights (frequency class x estimate) by expectation-maximisation over binned held-out tokens.

    ``bins`` has ``frequency``, ``pair`` and ``word`` (log ratios to the uniform estimate in steps of BIN; -1 for
    none) and ``n``. One token per estimate is added to every class, so no weight is 0 but that of bigrams whose
    context was never seen.
    """
    ratio = lambda name: np.where(bins[name] < 0, 0.0, np.exp(bins[name] * BIN - BIN))
    chances = np.stack([ratio("pair"), ratio("word"), np.ones(len(bins))])
    frequency, n = bins["frequency"].to_numpy(), bins["n"].to_numpy(np.float64)
    weights = np.full((FREQUENCY_CLASSES, 3), 1 / 3)
    for _ in range(rounds):
        parts = weights[frequency].T * chances
        parts *= n / parts.sum(0)
        sums = np.stack([np.bincount(frequency, p, FREQUENCY_CLASSES) for p in parts], 1) + 1
        sums[0, 0] = 0
        weights = sums / sums.sum(1, keepdims=True)
    return weights


def score_texts(docs: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text", tuning_share: int = 20,
                block_chars: int = 8_000_000) -> DataFrame:
    """(key, held_out, n_tokens, n_known, train_tokens, base_score, score) for every row of ``docs``.

    The model learns from the rows that are not ``held_out`` (null counts as not). Scores are log10 probabilities of
    whole texts: ``score`` by the interpolated model, ``base_score`` by add-one word frequencies. One in
    ``tuning_share`` training documents, drawn by a hash of the key, tunes the weights against counts without these
    documents; the final counts include them. ``n_known`` counts the tokens that occur in training texts. A null
    text is empty and has its end token only. Repeated rows count and score each; without training rows every token
    has the uniform probability.
    """
    kind = docs.schema[key].dataType.simpleString()
    draw = F.xxhash64(F.col(key).cast("string"), F.lit("block"))
    role = (F.when(held_out, HELD_OUT).when(F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit("tuning")), F.lit(tuning_share)) == 0, TUNING)
            .otherwise(COUNTED))
    size = docs.agg(F.sum(F.length(text))).first()[0] or 0
    blocks = 1 + size // block_chars
    few = 1 + blocks // 6
    rows = docs.select(F.col(key).alias("key"), text_bytes(text).alias("text"), role.alias("role"), draw.alias("draw"))
    rows = rows.select("key", "text", "role", F.when(F.col("role") == COUNTED, F.pmod("draw", F.lit(blocks))).otherwise(
        blocks + F.col("role") * few + F.pmod("draw", F.lit(few))).alias("block"))

    asked = rows.select("block", "role", "text").groupBy("block").applyInPandas(
        _ask(blocks), "bucket long, block long, role int, grams binary, counts binary, width int")
    folder = new_run_dir(docs.sparkSession, "ngram_counts")
    asked.groupBy("bucket").applyInPandas(_answer, "block long, left_out boolean, counts binary, width int, tokens long, types long, bucket long").write.parquet(folder)
    answers = docs.sparkSession.read.parquet(folder)
    sums = {r["left_out"]: (r["tokens"], r["types"]) for r in answers.where("block = -1").groupBy("left_out").agg(
        F.sum("tokens").alias("tokens"), F.sum("types").alias("types")).collect()}
    (tokens, types), (rest_tokens, rest_types) = sums.get(False, (0, 0)), sums.get(True, (0, 0))

    def bins(texts: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        _, frequency, chances, _ = _estimates(texts, found, rest_tokens, rest_types)
        with np.errstate(divide="ignore"):
            steps = np.ceil(np.maximum(np.log(chances[:2] / chances[2]), -BIN) / BIN) + 1
        table = pd.DataFrame({"frequency": frequency, "pair": np.where(chances[0] > 0, steps[0], -1).astype(np.int64),
                              "word": np.where(chances[1] > 0, steps[1], -1).astype(np.int64)})
        return table.value_counts().rename("n").reset_index()

    met = lambda part, replies: part.groupBy("block").cogroup(replies.groupBy("block"))
    tuning = (met(rows.where(F.col("role") == TUNING).select("block", "text"), answers.where("left_out and block >= 0"))
              .applyInPandas(bins, "frequency long, pair long, word long, n long")
              .groupBy("frequency", "pair", "word").agg(F.sum("n").alias("n")).toPandas())
    weights = learn_weights(tuning)

    def score(texts: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        counts, frequency, chances, sizes = _estimates(texts, found, tokens, types)
        starts = np.cumsum(sizes) - sizes
        mixed = np.log10((weights[frequency].T * chances).sum(0))
        base = np.log10((counts + 1) / (tokens + types + 1))
        return pd.DataFrame({"key": texts["key"], "held_out": texts["role"] == HELD_OUT, "n_tokens": sizes,
                             "n_known": np.add.reduceat((counts > 0).astype(np.int64), starts), "train_tokens": tokens,
                             "base_score": np.add.reduceat(base, starts), "score": np.add.reduceat(mixed, starts)})

    return (met(rows, answers.where("not left_out and block >= 0")).applyInPandas(
        score, f"key {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
        .withColumnRenamed("key", key))
