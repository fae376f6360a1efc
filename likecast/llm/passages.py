"""Remove passages that stand in an earlier document too, found by exact counts of word windows.

Consecutive windows that share a minimiser, the word run with the smallest hash inside each of them, travel as one
packed string to the bucket of that minimiser. Equal windows have equal minimisers, so they meet in one bucket,
where sorting finds them. Very common word runs come last in the order of hashes, so a line that many documents
share does not gather its neighbourhoods in one bucket; a longer shared passage leaves every task only once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import compress, count

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from likecast.llm.blobs import pack_numbers, text_parts, unpack_numbers
from likecast.llm.words import text_bytes

MINIMISER_WORDS = 3
PART_BYTES = 3 << 20
PASSAGES_KEPT = 100_000
#: A word that no UTF-8 text holds stands between packed strings.
BREAK = b"\xff"
FACTOR = np.uint64(0x9E3779B97F4A7C15)
LAST_ID = (1 << 63) - 1


def _mixed(numbers: np.ndarray) -> np.ndarray:
    numbers = (numbers ^ (numbers >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return numbers ^ (numbers >> np.uint64(32))


def _run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` words, from the words' hashes."""
    n = max(0, len(words) - length + 1)
    found = np.zeros(n, np.uint64)
    for d in range(length):
        found = found * FACTOR + words[d:d + n]
    return _mixed(found)


def _word_hashes(texts: list[bytes]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """All words, their hashes, and how many each text has."""
    ids, split = defaultdict(count().__next__), [t.split() for t in texts]
    words = [w for found in split for w in found]
    places = np.fromiter(map(ids.__getitem__, words), np.int64, len(words))
    return words, np.array([xxhash.xxh64_intdigest(w) for w in ids], np.uint64)[places], np.array([len(s) for s in split], np.int64)


def _smallest(values: np.ndarray, length: int) -> np.ndarray:
    """The smallest of every ``length`` consecutive values."""
    size = 1
    while size < length:
        step = min(size, length - size)
        values, size = np.minimum(values[:-step], values[step:]), size + step
    return values


def _common_runs(rows: DataFrame, chars: int, one_in: int = 100, one_per: int = 1_400_000) -> np.ndarray:
    """Hashes of the word runs that are very common in one of ``one_in`` documents, fewer than ``one_per``.

    They only steer which bucket windows go to, so the sample does not change any result.
    """
    def tally(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in text_parts(frames, PART_BYTES):
            found, n = np.unique(_run_hashes(_word_hashes(frame["text"].tolist())[1], MINIMISER_WORDS), return_counts=True)
            yield pd.DataFrame({"run": found.view(np.int64), "n": n})

    chosen = rows.where(F.pmod(F.xxhash64("id"), F.lit(one_in)) == 0).select("text")
    common = chosen.mapInPandas(tally, "run long, n long").groupBy("run").agg(F.sum("n").alias("n")).where(
        F.col("n") >= max(16, chars // one_in // one_per))
    return np.sort(common.select("run").toPandas()["run"].to_numpy(np.int64).view(np.uint64))


def _shared(tokens: np.ndarray, owner: np.ndarray, window: int) -> np.ndarray:
    """The starts of the windows whose words also start in the text of a smaller owner. Token 0 divides texts."""
    part = np.cumsum(tokens == 0)
    n = max(0, len(tokens) - window + 1)
    starts = np.flatnonzero((part[:n] == part[window - 1:]) & (tokens[:n] > 0))
    keys = _run_hashes(_mixed((tokens.astype(np.uint64) + np.uint64(1)) * FACTOR), window)[starts]
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again = np.append(same, False) | np.append(False, same)
    starts, keys = starts[order[again]], keys[order[again]]
    if not len(starts):
        return starts
    groups = np.cumsum(np.append(True, keys[1:] != keys[:-1])) - 1
    first = starts[np.append(0, np.flatnonzero(np.diff(groups)) + 1)][groups]
    if any((tokens[starts + d] != tokens[first + d]).any() for d in range(window)):  # different windows, equal hashes
        groups = np.unique(tokens[starts[:, None] + np.arange(window)], axis=0, return_inverse=True)[1].ravel()
        order = np.argsort(groups, kind="stable")
        starts, groups = starts[order], groups[order]
    low = np.minimum.reduceat(owner[starts], np.append(0, np.flatnonzero(np.diff(groups)) + 1))
    return starts[low[groups] < owner[starts]]


def _joined(starts: np.ndarray, length: np.ndarray | int, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted stretches as (indices of the first of each group, end of each group), joined where they overlap or
    touch unless ``breaks`` is set for the later one."""
    ends = starts + length
    first = np.flatnonzero(np.append(True, (starts[1:] > ends[:-1]) | breaks[1:])) if len(starts) else np.zeros(0, np.int64)
    return first, np.maximum.reduceat(ends, first) if len(starts) else ends


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = 13,
                      bucket_chars: int = 3_000_000) -> DataFrame:
    """(id, mark, start, length): stretches of words that lie in windows which also start in a smaller document.

    ``mark`` is a hash of the text, which tells rows with the same key apart. Stretches of a document may overlap.
    """
    rows = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(LAST_ID)).alias("id"), text_bytes(text).alias("text"))
    chars = docs.agg(F.sum(F.length(text))).first()[0] or 0
    common, buckets = _common_runs(rows, chars), 1 + chars // bucket_chars
    top = np.uint64(1 << 63)

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        met: dict[bytes, int] = {}
        for frame in text_parts(frames, PART_BYTES):
            frame = frame.sort_values("id", kind="stable")
            words, hashes, sizes = _word_hashes(frame["text"].tolist())
            doc = np.repeat(np.arange(len(sizes)), sizes)
            n = len(words) - window + 1
            if n < 1:
                continue
            runs = _run_hashes(hashes, MINIMISER_WORDS)
            runs = np.where(np.isin(runs, common), runs | top, runs & ~top)
            lowest = _smallest(runs, window - MINIMISER_WORDS + 1)
            whole = doc[:n] == doc[window - 1:]
            new = np.append(True, (lowest[1:] != lowest[:-1]) | (doc[1:n] != doc[:n - 1]))
            starts = np.flatnonzero(new & whole)
            stops = np.append(np.flatnonzero(new | ~whole), n)
            stops = stops[np.searchsorted(stops, starts, "right")] + window - 1
            ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
            joined, begins = b" ".join(words), np.append(0, ends)
            ids, marks = frame["id"].to_numpy(np.int64), frame["mark"].to_numpy(np.int64)
            strings = [joined[a:b] for a, b in zip(begins[starts].tolist(), (begins[stops] - 1).tolist())]
            seen = np.zeros(len(strings), bool)
            for i, (string, name) in enumerate(zip(strings, ids[doc[starts]].tolist())):
                earlier = met.setdefault(string, name)
                if earlier < name:
                    seen[i] = True
                elif name < earlier:
                    met[string] = name
            if len(met) > PASSAGES_KEPT:
                met.clear()
            at = starts - (np.cumsum(sizes) - sizes)[doc[starts]]
            bucket = (_mixed(lowest[starts]) % np.uint64(buckets)).astype(np.int64)
            order = np.flatnonzero(~seen)[np.argsort(bucket[~seen], kind="stable")]
            found = []
            for part in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if len(order) else []:
                owners, places = np.unique(doc[starts[part]], return_inverse=True)
                text = (b" " + BREAK + b" ").join([strings[i] for i in part])
                found.append((bucket[part[0]], ids[owners].tobytes(), marks[owners].tobytes(), pack_numbers(places, at[part]),
                              zstandard.compress(text, 5)))
            known = np.flatnonzero(seen)
            if len(known):
                first, ends = _joined(starts[known], stops[known] - starts[known], np.append(True, np.diff(doc[starts[known]]) > 0))
                owners, places = np.unique(doc[starts[known[first]]], return_inverse=True)
                found.append((int(ids[owners[0]]) % buckets, ids[owners].tobytes(), marks[owners].tobytes(),
                              pack_numbers(places, at[known[first]], ends - starts[known[first]]), None))
            yield pd.DataFrame(found, columns=["bucket", "ids", "marks", "places", "strings"])

    def compare(parts: pd.DataFrame) -> pd.DataFrame:
        numbers, tokens, found = defaultdict(count().__next__), [], []
        numbers[BREAK]
        owners, marks, begins, held = [], [], [], parts["strings"].notna()
        for ids, mark, places in parts.loc[~held, ["ids", "marks", "places"]].itertuples(index=False):
            owner, start, length = unpack_numbers(places)
            found.append((np.frombuffer(ids, np.int64)[owner], np.frombuffer(mark, np.int64)[owner], start, length))
        for ids, mark, places, strings in parts.loc[held, ["ids", "marks", "places", "strings"]].itertuples(index=False):
            split = zstandard.decompress(strings).split(b" ")
            tokens += [np.fromiter(map(numbers.__getitem__, split), np.int32, len(split)), np.zeros(1, np.int32)]
            owner, start = unpack_numbers(places)
            owners.append(np.frombuffer(ids, np.int64)[owner])
            marks.append(np.frombuffer(mark, np.int64)[owner])
            begins.append(start)
        if tokens:
            tokens, owners, marks, begins = map(np.concatenate, (tokens, owners, marks, begins))
            string = np.cumsum(tokens == 0) - (tokens == 0)
            starts = np.sort(_shared(tokens, owners[string], window))
            first, ends = _joined(starts, window, np.append(True, np.diff(string[starts]) > 0))
            starts, heads = starts[first], np.append(0, np.flatnonzero(tokens == 0) + 1)
            of = string[starts]
            found.append((owners[of], marks[of], begins[of] + starts - heads[of], ends - starts))
        return pd.DataFrame(dict(zip(("id", "mark", "start", "length"), map(np.concatenate, zip(*found)))))

    packed = rows.withColumn("mark", F.xxhash64("text")).mapInPandas(
        pack, "bucket long, ids binary, marks binary, places binary, strings binary")
    return packed.groupBy("bucket").applyInPandas(compare, "id long, mark long, start long, length long")


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = 13) -> DataFrame:
    """(key, n_words, n_removed, kept) for every row: its text without passages of ``window`` words or more that also
    stand in a document with a smaller key. ``kept`` holds the words left, in UTF-8 with one blank between them.

    Words lie between ASCII white space and are compared exactly. Every word goes that lies in a window whose words
    also start in a smaller document; what a document repeats within itself stays. Keys are whole numbers. Rows that
    share a key count as one document; those with a null key come after all others. Null texts have no words.
    """
    def cut(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, starts, lengths in batches:
            found = []
            for content, begins, sizes in zip(texts, starts, lengths):
                words = content.split()
                stay = np.ones(len(words), bool)
                for a, n in zip(begins, sizes) if begins is not None else ():
                    stay[a:a + n] = False
                left = int(stay.sum())
                found.append((len(words), len(words) - left, b" ".join(words if left == len(words) else compress(words, stay.tolist()))))
            yield pd.DataFrame(found, columns=["n_words", "n_removed", "kept"])

    spans = repeated_passages(docs, key, text, window).groupBy("id", "mark").agg(
        F.collect_list(F.struct("start", "length")).alias("spans"))
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(key).cast("long"), F.lit(LAST_ID)).alias("id"), text_bytes(text).alias("text"))
    clean = F.pandas_udf(cut, "n_words long, n_removed long, kept binary")(F.col("text"), F.col("spans.start"), F.col("spans.length"))
    return (rows.withColumn("mark", F.xxhash64("text")).join(spans, ["id", "mark"], "left")
            .select("key", clean.alias("clean")).select(F.col("key").alias(key), "clean.*"))
