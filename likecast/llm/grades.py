"""Quality grades by ordinal regression: one weight vector over hashed text features, and ordered thresholds
that cut its score into grades."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from likecast.llm.words import text_bytes

PIECES = re.compile(r"[^\W\d_]+|\d+|[^\w\s]+|_+")
TOKENS_KEPT = 200_000


@dataclass
class GradeModel:
    """P(grade <= k) = sigmoid(thresholds[k] - weights . features) for k below the top grade."""

    weights: np.ndarray
    thresholds: np.ndarray
    bits: int


class _Features(dict):
    """Hashed features of a raw token: the stems (first four and six characters) of its pieces."""

    def __init__(self, bits: int):
        super().__init__()
        self.mask = (1 << bits) - 1

    def __missing__(self, token: bytes) -> list[int]:
        if len(self) >= TOKENS_KEPT:
            self.clear()
        found = self[token] = [xxhash.xxh64_intdigest(stem.encode()) & self.mask
                               for piece in PIECES.findall(token.decode("utf-8", "replace").lower())
                               for stem in {piece[:4], piece[:6]}]
        return found

    def of(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Feature ids of a whole text and their values: log-scaled counts, scaled to length one. Feature 0
        also counts the words that repeat the word before them."""
        tokens = text.split()
        ids = np.fromiter(chain.from_iterable(map(self.__getitem__, tokens)), np.int32)
        repeats = sum(map(bytes.__eq__, tokens, tokens[1:]))
        found, counts = np.unique(np.concatenate([ids, np.zeros(repeats, np.int32)]), return_counts=True)
        values = 1 + np.log(counts)
        return found, (values / np.sqrt((values ** 2).sum()) if len(values) else values).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def _descend(rows: np.ndarray, ids: np.ndarray, values: np.ndarray, grades: np.ndarray, top: int, bits: int,
             steps: int, rate: float, decay: float) -> tuple[np.ndarray, np.ndarray]:
    """Maximum likelihood weights and thresholds by adaptive gradient steps over all rows at once."""
    size, n = 1 << bits, len(grades)
    params = np.concatenate([np.zeros(size), np.linspace(-2, -1, top)])
    mean, square = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        score = np.bincount(rows, params[ids] * values, n)
        cuts = params[size:]
        upper = np.where(grades == top, 1.0, _sigmoid(cuts[np.minimum(grades, top - 1)] - score))
        lower = np.where(grades == 0, 0.0, _sigmoid(cuts[np.maximum(grades - 1, 0)] - score))
        chance = np.maximum(upper - lower, 1e-12)
        up, down = upper * (1 - upper) / chance, lower * (1 - lower) / chance
        slope = np.concatenate([np.bincount(ids, ((up - down) / n)[rows] * values, size) + decay * params[:size],
                                [(down[grades == k + 1].sum() - up[grades == k].sum()) / n for k in range(top)]])
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        params -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        params[size:].sort()
    return params[:size], params[size:]


def fit_grades(docs: DataFrame, ratings: DataFrame, text: str = "text", grade: str = "grade", key: str = "doc_id",
               rows: int = 8000, bits: int = 18, seen_share: float = 0.0025, steps: int = 200, rate: float = 1.0,
               decay: float = 1e-6) -> GradeModel:
    """Learn from the documents of at most ``rows`` ratings, those with the smallest hash of their key.

    ``ratings`` holds a ``key`` and a whole-number ``grade`` from 0. Tasks turn the sampled texts into hashed
    features; the fit runs on those. Features in less than ``seen_share`` of the sampled documents get no weight.
    Repeated rows count again, and very long texts are read whole. Ratings with a null key or grade, or without a document, are not used; a null text is
    empty. Without usable ratings, or with a single grade, every document gets the top grade that was seen.
    """
    def featurise(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        features = _Features(bits)
        for frame in frames:
            found = [features.of(x) for x in frame["text"]]
            yield pd.DataFrame({"grade": frame["grade"], "ids": [i.tobytes() for i, _ in found],
                                "values": [v.tobytes() for _, v in found]})

    chosen = (ratings.select(F.col(key).alias("key"), F.col(grade).cast("int").alias("grade")).dropna()
              .orderBy(F.xxhash64(F.col("key").cast("string")), "key", "grade").limit(rows))
    sample = (docs.select(F.col(key).alias("key"), text_bytes(text).alias("text")).join(F.broadcast(chosen), "key")
              .select("grade", "text").mapInPandas(featurise, "grade int, ids binary, values binary").collect())
    top = max((r["grade"] for r in sample), default=0)
    if len({r["grade"] for r in sample}) < 2:
        return GradeModel(np.zeros(1 << bits, np.float32), np.full(top, -35.0), bits)
    found = [np.frombuffer(r["ids"], np.int32) for r in sample]
    index = np.repeat(np.arange(len(found)), [len(x) for x in found])
    ids, values = np.concatenate(found), np.concatenate([np.frombuffer(r["values"], np.float32) for r in sample])
    common = np.bincount(ids, minlength=1 << bits)[ids] >= seen_share * len(sample)
    weights, thresholds = _descend(index[common], ids[common], values[common], np.array([r["grade"] for r in sample]),
                                   top, bits, steps, rate, decay)
    return GradeModel(weights.astype(np.float32), thresholds, bits)


def rate(text: Column | str, model: GradeModel) -> Column:
    """STRUCT<grade, top> of a whole text: the expected grade and the probability of the top grade.

    Null and empty texts have no features and get what the thresholds alone say.
    """
    shared = SparkSession.active().sparkContext.broadcast(vars(model))

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        learned = GradeModel(**shared.value)
        features = _Features(learned.bits)
        for batch in batches:
            totals = np.array([learned.weights[ids] @ values for ids, values in map(features.of, batch)], np.float64)
            tails = 1 - _sigmoid(learned.thresholds[None, :] - totals[:, None])
            yield pd.DataFrame({"grade": tails.sum(1), "top": tails[:, -1] if tails.shape[1] else 1.0},
                               index=range(len(totals)))

    return F.pandas_udf(score, "grade double, top double")(text_bytes(text))
