"""Language identification, word first: known words score by their frequency in each language, unseen
words fall back to character n-grams, from the longest that is known to single characters."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from likecast.llm.words import text_bytes

LETTERS = re.compile(r"[^\W\d_]+")
WORDS_AND_SPACES = re.compile(LETTERS.pattern + "| ")
UNDETERMINED = "und"
#: Texts are scored in groups that look up at most about this many scores; a text has no more n-grams than bytes.
SCORES_AT_ONCE = 32_000_000


@dataclass
class LanguageModel:
    """Log shares per language: one row of ``scores`` per known word or n-gram.

    ``grams`` and ``known`` map a string to its row. Every row holds log P(language | string) under equal
    priors, so rows of words and of n-grams add up on one scale.
    """

    languages: list[str]
    known: dict[str, int]
    grams: dict[str, int]
    scores: np.ndarray
    longest: int


def _letter_words(text: bytes) -> list[str]:
    return LETTERS.findall(text.decode("utf-8", "replace").lower())


def _word_grams(word: str, n: int) -> list[str]:
    """The character n-grams of a word between its ends, which ``^`` and ``$`` mark."""
    marked = f"^{word}$" if n > 1 else word
    return [marked[i:i + n] for i in range(len(marked) - n + 1)]


def _count_strings(longest: int):
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for language, texts in frame.groupby("lang")["text"]:
                found = Counter()
                for text in texts:
                    found.update(_letter_words(text))
                strings = Counter({(0, w): n for w, n in found.items()})
                for word, times in found.items():
                    for n in range(1, longest + 1):
                        for gram in _word_grams(word, n):
                            strings[n, gram] += times
                yield pd.DataFrame({"lang": language, "size": [k[0] for k in strings],
                                    "string": [k[1] for k in strings], "n": list(strings.values())})
    return count


def fit_language_model(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
                       docs_per_language: int = 1500, word_seen: int = 5, gram_seen: int = 10, longest: int = 5) -> LanguageModel:
    """Learn word and n-gram frequencies from about ``docs_per_language`` labelled documents per language.

    The documents are drawn by a hash of their key, so every language, however rare, is learned from as many
    documents as it has up to that bound. The model knows the words that
    occur at least ``word_seen`` times in them and the n-grams of up to ``longest`` characters that occur at least
    ``gram_seen`` times; other words back off. Repeated rows count again. Rows with a null text or language are not
    used; without usable rows the model knows no language.
    """
    labelled = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    sizes = labelled.groupBy(F.col(lang).alias("lang")).count().collect()
    if not sizes:
        return LanguageModel([], {}, {}, np.zeros((0, 0), np.float32), longest)
    languages = sorted(r["lang"] for r in sizes)
    shares = F.create_map(*[F.lit(x) for r in sizes for x in (r["lang"], min(1.0, docs_per_language / r["count"]))])
    draw = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(1 << 20)) / (1 << 20)
    sample = (labelled.where(draw < shares[F.col(lang)])
              .select(F.col(lang).alias("lang"), text_bytes(text).alias("text")))
    counts = (sample.mapInPandas(_count_strings(longest), "lang string, size int, string string, n long")
              .groupBy("size", "string", "lang").agg(F.sum("n").alias("n"))
              .groupBy("size", "string").agg(F.sum("n").alias("total"),
                                             F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("by")))
    top = counts.where(F.col("total") >= F.when(F.col("size") == 0, word_seen).otherwise(gram_seen)).collect()
    known = {r["string"]: i for i, r in enumerate(top) if r["size"] == 0}
    grams = {r["string"]: i for i, r in enumerate(top) if r["size"] > 0}
    sizes_of = np.array([r["size"] for r in top])
    table = np.array([[r["by"].get(x, 0) for x in languages] for r in top], np.float64).reshape(-1, len(languages))
    for size in range(longest + 1):
        rows = sizes_of == size
        table[rows] = (table[rows] + 0.5) / (table[rows].sum(0) + 1)
    scores = np.log(table / table.sum(1, keepdims=True)) if len(table) else table
    return LanguageModel(languages, known, grams, scores.astype(np.float32), longest)


def _score_rows(word: str, model: LanguageModel) -> list[int]:
    """The rows of ``model.scores`` whose mean is the word's score; none if not even a character of it is known."""
    if (at := model.known.get(word)) is not None:
        return [at]
    row_of = model.grams.get
    for n in range(min(model.longest, len(word) + 2), 0, -1):
        if rows := [r for g in _word_grams(word, n) if (r := row_of(g)) is not None]:
            return rows
    return []


def _score_tokens(tokens: list[bytes], model: LanguageModel) -> np.ndarray:
    """One row per token: the summed scores of its words. No token may hold white space.

    New words can be as many as the texts are long, so all scores are read and added up together.
    """
    rows, sizes, places, place = [], [], [], 0
    for word in WORDS_AND_SPACES.findall(b" ".join(tokens).decode("utf-8", "replace").lower()):
        if word == " ":
            place += 1
        elif found := _score_rows(word, model):
            rows += found
            sizes.append(len(found))
            places.append(place)
    table = np.zeros((len(tokens), len(model.languages)), np.float32)
    if rows:
        sums = np.add.reduceat(model.scores[rows], np.cumsum([0, *sizes[:-1]]))
        np.add.at(table, places, sums / np.array(sizes, np.float32)[:, None])
    return table


def detect(text: Column | str, model: LanguageModel) -> Column:
    """STRUCT<lang, score> of a whole text: the likeliest learned language and its share of the probability.

    Of languages that tie, the first by name counts. A null text, a text without any letter, or a model without languages gives ``und`` with score 0.
    """
    # Plain values, as executors have no copy of the class; the kept words and n-grams bound their size.
    shared = SparkSession.active().sparkContext.broadcast(vars(model))

    def name(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        learned = LanguageModel(**shared.value)
        room = SCORES_AT_ONCE // max(1, len(learned.languages))
        for batch in batches:
            best, share = [], []
            for _, texts in batch.groupby(batch.map(len).cumsum() // room):
                split = pc.ascii_split_whitespace(pa.array(texts, pa.binary()).cast(pa.string(), safe=False))
                tokens = split.flatten().dictionary_encode()
                table = _score_tokens(tokens.dictionary.cast(pa.binary()).to_pylist(), learned)
                rows, ends = tokens.indices.to_numpy(), split.offsets.to_numpy()
                for content, start, end in zip(texts, ends, ends[1:]):
                    if learned.languages and any(map(str.isalpha, content.decode("utf-8", "replace"))):
                        total = table[rows[start:end]].sum(0, dtype=np.float64)
                        best.append(learned.languages[int(total.argmax())])
                        share.append(float(1 / np.exp(total - total.max()).sum()))
                    else:
                        best.append(UNDETERMINED)
                        share.append(0.0)
            yield pd.DataFrame({"lang": best, "score": share})

    return F.pandas_udf(name, "lang string, score double")(text_bytes(text))

