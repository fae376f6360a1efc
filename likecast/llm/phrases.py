"""Phrases whose words keep together, mined from exact n-gram counts in weighted acyclic automata.

Every word starts one path of up to ``longest`` words, so the paths of a shard form an automaton in which the weight
of an arc counts the n-gram that leads to it. Shards cut their automata into ranges of path prefixes, and each range
is the union of all shards' parts with the weights added. Ranges are cut from a sample of the paths, so a common
word or pair spreads over several; the few n-grams that lie across a cut are added up afterwards.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from likecast.llm.blobs import pack_numbers, text_parts, unpack_numbers
from likecast.llm.words import text_bytes
from likecast.session import checkpointed

UNKNOWN = "und"
#: A byte that no UTF-8 text holds stands for the end of a piece.
BREAK = b"\xff"
PIECE_ENDS = bytes.maketrans(b".,;:!?\n\v\f\r" + bytes(range(65, 91)), BREAK * 10 + bytes(range(97, 123)))
#: A path's place in the order of prefixes: so many bits of the hash of each of its words.
KEY_BITS = (24, 16, 12, 12)
PART_BYTES = 4 << 20


def piece_words(texts: list[bytes]) -> list[bytes]:
    """The words of all texts, with BREAK behind every piece. Pieces end at punctuation, line breaks and text ends."""
    return BREAK.join([*texts, b""]).translate(PIECE_ENDS).replace(BREAK, b" " + BREAK + b" ").split()


@dataclass
class CountAutomaton:
    """Arcs in layers: layer d holds every different path of d + 1 words once, as its last word (``labels``), its arc
    in the layer before (``parents``) and how often it occurs (``weights``)."""

    labels: list[np.ndarray]
    parents: list[np.ndarray]
    weights: list[np.ndarray]


def build_automaton(paths: np.ndarray, counts: np.ndarray) -> CountAutomaton:
    """The automaton of sorted different paths (a row each, -1 behind the last word) and their counts."""
    made, fresh = CountAutomaton([], [], []), np.arange(len(paths)) == 0
    arc = np.zeros(len(paths), np.int64)
    for words in paths.T:
        fresh[1:] |= words[1:] != words[:-1]
        inside = words >= 0
        new = fresh & inside
        made.labels.append(words[new])
        made.parents.append(arc[new])
        arc = np.cumsum(new) - 1
        made.weights.append(np.bincount(arc[inside], counts[inside], new.sum()).astype(np.int64))
    return made


def unite(automata: list[CountAutomaton], words: int) -> CountAutomaton:
    """The union of automata over the same ``words`` labels; the weights of equal paths add up."""
    made, states = CountAutomaton([], [], []), [np.zeros(1, np.int64)] * len(automata)
    for layer in range(len(automata[0].labels)):
        keys = [state[a.parents[layer]] * words + a.labels[layer] for a, state in zip(automata, states)]
        found, arcs = np.unique(np.concatenate(keys), return_inverse=True)
        made.labels.append(found % words)
        made.parents.append(found // words)
        made.weights.append(np.bincount(arcs, np.concatenate([a.weights[layer] for a in automata]), len(found)).astype(np.int64))
        states = np.split(arcs, np.cumsum([len(k) for k in keys])[:-1])
    return made


def _paths(texts: list[bytes], longest: int) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The different words, and the sorted different paths over their places with their counts."""
    ids = defaultdict(count().__next__)
    ids[BREAK]
    tokens = np.fromiter(map(ids.__getitem__, piece_words(texts)), np.int64)
    size, after = len(ids), np.append(tokens, np.zeros(longest, np.int64))
    columns = [tokens]
    for d in range(1, longest):
        columns.append(np.where(columns[-1] > 0, after[d:len(tokens) + d], 0))
    columns = [c[tokens > 0] for c in columns]
    known, codes = [], np.zeros(len(columns[0]), np.int64)
    for column in columns:  # ranks of ever longer paths keep the codes short
        values, codes = np.unique(codes * size + column, return_inverse=True)
        known.append(values)
    counts, rows = np.bincount(codes, minlength=len(known[-1])), []
    at = np.arange(len(known[-1]))
    for values in reversed(known):
        rows.append(values[at] % size)
        at = values[at] // size
    return list(ids), np.stack(rows[::-1], 1) - 1, counts


def _hashes(words: list[bytes], language: str) -> tuple[np.ndarray, np.ndarray]:
    """Per word: its hash as the first word of a path in ``language``, and as a later one."""
    seed = zlib.crc32(language.encode())
    first = np.array([xxhash.xxh64_intdigest(w, seed) for w in words], np.uint64)
    return first, np.array([xxhash.xxh64_intdigest(w) for w in words], np.uint64)


def _shifts(longest: int) -> list[int]:
    bits = [*KEY_BITS, *[0] * longest][:longest]
    return [64 - sum(bits[:d + 1]) for d in range(longest)]


def _key_part(hashes: tuple[np.ndarray, np.ndarray], words: np.ndarray, layer: int) -> np.ndarray:
    """What the words at place ``layer`` of their paths add to the paths' keys; nothing for -1."""
    if layer >= len(KEY_BITS) or not len(hashes[0]):
        return np.zeros(len(words), np.uint64)
    part = hashes[min(layer, 1)][words] >> np.uint64(64 - KEY_BITS[layer])
    return np.where(words < 0, np.uint64(0), part << np.uint64(_shifts(layer + 1)[layer]))


def _keys(hashes: tuple[np.ndarray, np.ndarray], paths: np.ndarray) -> np.ndarray:
    return sum((_key_part(hashes, words, d) for d, words in enumerate(paths.T)), np.zeros(len(paths), np.uint64))


def _range_cuts(rows: DataFrame, ranges: int, longest: int, one_in: int = 100) -> np.ndarray:
    """Keys that cut the paths into about ``ranges`` equal ranges, from one in ``one_in`` documents.

    Cuts only share out the work: wherever they lie, the counts are the same.
    """
    def sample(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in text_parts(frames, PART_BYTES):
            for language, part in frame.groupby("lang"):
                words, paths, _ = _paths(part["text"].tolist(), longest)
                yield pd.DataFrame({"key": (_keys(_hashes(words[1:], language), paths)[::16] >> np.uint64(1)).astype(np.int64)})

    if ranges < 2:
        return np.zeros(0, np.uint64)
    shares = [i / ranges for i in range(1, ranges)]
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(one_in)) == 0)
    cuts = chosen.mapInPandas(sample, "key long").agg(F.percentile_approx("key", shares, 10 * ranges)).first()[0]
    return np.unique(np.array(cuts or [], np.int64)).astype(np.uint64) << np.uint64(1)


def count_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = 4, least: int = 30,
                  range_chars: int = 8_000_000) -> DataFrame:
    """(lang, phrase, size, n): how often each n-gram of up to ``longest`` words occurs in its language, if at least
    ``least`` times; and per language a row of size 0 with the number of all words.

    Words are in small letters (A-Z) between blanks, phrases lie within a piece, and overlapping occurrences count.
    A null text is empty and a null language is ``und``. Repeated rows count each; no documents give no rows.
    """
    rows = docs.select(text_bytes(text).alias("text"), F.coalesce(F.col(lang).cast("string"), F.lit(UNKNOWN)).alias("lang"))
    chars = docs.agg(F.sum(F.length(text))).first()[0] or 0
    cuts = _range_cuts(rows, 1 + chars // range_chars, longest)

    def shards(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in text_parts(frames, PART_BYTES):
            found = []
            for language, part in frame.groupby("lang"):
                words, paths, counts = _paths(part["text"].tolist(), longest)
                words = np.array(words[1:], object)
                place = np.searchsorted(cuts, _keys(_hashes(words, language), paths), "right")
                order = np.argsort(place, kind="stable")
                for at in np.split(order, np.flatnonzero(np.diff(place[order])) + 1) if len(order) else []:
                    used, labels = np.unique(np.append(paths[at], -1), return_inverse=True)
                    made = build_automaton(labels[:-1].reshape(-1, longest) - 1, counts[at])
                    found.append((place[at[0]], language, zstandard.compress(b" ".join(words[used[1:]]), 1),
                                  pack_numbers(*made.labels, *made.parents, *made.weights)))
            yield pd.DataFrame(found, columns=["range", "lang", "words", "arcs"])

    def add_up(parts: pd.DataFrame) -> pd.DataFrame:
        edges = cuts[max(0, parts["range"].iloc[0] - 1):parts["range"].iloc[0] + 1]
        found = []
        for language, shard in parts.groupby("lang"):
            ids, automata = defaultdict(count().__next__), []
            for words, arcs in zip(shard["words"], shard["arcs"]):
                names = np.fromiter(map(ids.__getitem__, zstandard.decompress(words).split(b" ")), np.int64)
                arrays = unpack_numbers(arcs)
                automata.append(CountAutomaton([names[x] for x in arrays[:longest]], arrays[longest:2 * longest], arrays[2 * longest:]))
            whole, words = unite(automata, len(ids)), list(ids)
            hashes, keys = _hashes(words, language), np.zeros(1, np.uint64)
            found.append((language, "", 0, int(whole.weights[0].sum())))
            for layer, shift in enumerate(_shifts(longest)):
                keys = keys[whole.parents[layer]] + _key_part(hashes, whole.labels[layer], layer)
                shown = whole.weights[layer] >= least
                for edge in edges:  # the rest of such a phrase may lie beyond the cut
                    shown |= keys >> np.uint64(shift) == edge >> np.uint64(shift)
                arcs = np.flatnonzero(shown)
                counts, paths = whole.weights[layer][arcs], []
                for back in range(layer, -1, -1):
                    paths.append([words[x] for x in whole.labels[back][arcs]])
                    arcs = whole.parents[back][arcs]
                found += [(language, b" ".join(p).decode("utf-8", "replace"), layer + 1, int(n)) for p, n in zip(zip(*paths[::-1]), counts)]
        return pd.DataFrame(found, columns=["lang", "phrase", "size", "n"])

    parts = rows.mapInPandas(shards, "range long, lang string, words binary, arcs binary")
    return (parts.groupBy("range").applyInPandas(add_up, "lang string, phrase string, size int, n long")
            .groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("size") == 0)))


def _words(phrase: str, start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), start, length), " ")


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = 4, least: int = 30,
                 first: int = 2000, inside: int = 80) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``first`` phrases of every language that keep together best.

    A phrase of 2 to ``longest`` words that occurs ``a`` times, ``least`` or more, is cut in two where that gives the
    lowest score, floor(2000000 a / (l + r)), of its parts' counts ``l`` and ``r`` (ties: the shorter first part).
    A phrase is left out if a longer one that holds it occurs at least ``inside`` percent as often. ``n`` counts all
    words of the language. Ties in score go to the more frequent phrase, then by text. See :func:`count_phrases` for
    nulls and repeated rows.
    """
    counted = checkpointed(count_phrases(docs, text, lang, longest, least))
    grams, phrases = counted.where("size > 0"), counted.where("size > 1")
    cut = phrases.select("lang", "phrase", F.col("n").alias("a"), "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cut = cut.select("lang", "phrase", "a", "k", _words("phrase", 1, F.col("k")).alias("head"),
                     _words("phrase", F.col("k") + 1, F.col("size") - F.col("k")).alias("tail"))
    part = lambda name, n: grams.select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    share = F.expr("(2000000 * cast(a as decimal(20, 0))) div (cast(l as decimal(20, 0)) + r)")
    scored = (cut.join(part("head", "l"), ["lang", "head"]).join(part("tail", "r"), ["lang", "tail"])
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct(share.alias("score"), "k", "l", "r")).alias("cut")))

    spans = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda m: F.transform(
        F.sequence(F.lit(1), F.col("size") - m + 1), lambda i: _words("phrase", i, m))))
    longer = (phrases.where("size > 2").select("lang", "n", F.explode(spans).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    sizes = counted.where("size = 0").select("lang", "n")
    best = (scored.join(longer, ["lang", "phrase"], "left").where(F.expr(f"longer is null or 100 * longer < {inside} * a"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= first))
    return best.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
