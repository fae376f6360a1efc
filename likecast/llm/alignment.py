"""How two tokenizers cut the same texts: token groups with common ends, and the token pairs that overlap.

Texts are shuffled whole, so each different text is tokenised and aligned once, however many documents hold it. Pair
counts weigh it by its copies. Texts are aligned in blocks: a block asks once for every different pair it holds, the
pairs are added up by their first token, and the answers go back to the blocks that asked.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from likecast.llm.blobs import pack_numbers, text_parts, unpack_numbers
from likecast.llm.words import kept_by_worker, text_bytes
from likecast.session import stored

PART_BYTES = 2 << 20
WORDS_KEPT = 250_000
WORDS_TOGETHER = 20_000
#: Neither tokenizer joins what stands on both sides of a single blank before a visible character.
WORD_START = re.compile(r"(?<! ) (?=\S)")
ODD_BLANK = re.compile(r" (?:\s|$)")
#: How the byte-level vocabulary cuts texts before it merges bytes.
BYTE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MEASURES = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


def split_words(text: str) -> list[str]:
    """The stretches of " " + ``text`` that both tokenizers cut on their own, each without its first blank."""
    if not text.startswith(" ") and not ODD_BLANK.search(text):
        return text.split(" ")
    found = WORD_START.split(" " + text)
    return found[1:] if not found[0] else [found[0][1:], *found[1:]]


class WordAligner(dict):
    """Per word with a blank before it: its groups as text, the numbers of tokens of both kinds, of groups and of
    links, and its links (first id * ``width`` + second id, 64 bits each). A word that the second tokenizer changes
    has no groups (None)."""

    def __init__(self, rank_file: str, piece_file: str):
        super().__init__()
        self.older: dict[str, tuple] = {}
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.first = Encoding("ranks", pat_str=BYTE_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.second = SentencePieceProcessor(model_file=piece_file)
        self.width = self.second.get_piece_size()
        pieces = map(self.second.id_to_piece, range(self.width))
        self.second_bytes = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode()
                             for i, p in enumerate(pieces)]
        self.first_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.first_sizes[list(ranks.values())] = list(map(len, ranks))
        self.second_sizes = np.array(list(map(len, self.second_bytes)))
        names = lambda n, end: np.array([b"%d%c" % (i, mark) for i in range(n) for mark in (b",", end)], object)
        self.first_names, self.second_names = names(len(self.first_sizes), b"|"), names(self.width, b";")

    def learn(self, words: dict[str, int]) -> None:
        """Tokenise and align those ``words`` that are new."""
        if len(self) > WORDS_KEPT:
            self.older = dict(self)
            self.clear()
        self.update((w, self.older[w]) for w in self.older.keys() & words.keys())
        new = [w for w in words if w not in self]
        for part in (new[i:i + WORDS_TOGETHER] for i in range(0, len(new), WORDS_TOGETHER)):
            pieces = self.second.encode(part, num_threads=1)
            flat = list(chain.from_iterable(pieces))
            given = b"".join(map(self.second_bytes.__getitem__, flat))
            ends = np.append(0, np.cumsum(self.second_sizes[np.array(flat, np.int64)]))[np.cumsum(list(map(len, pieces)))].tolist()
            plain, blank = [], []
            for word, ids, x, y in zip(part, pieces, [0, *ends], ends):
                if given[x:y] == b" " + word.encode():
                    (plain if word[:1].strip() else blank).append((word, ids, y - x))
                else:
                    self[word] = None, 0, 0, 0, 0, b""
            if plain or blank:
                self._align(len(plain), *zip(*plain, *blank))

    def _align(self, plain: int, words: tuple[str], pieces: tuple[list[int]], sizes: tuple[int]) -> None:
        """Add ``words``. The first ``plain`` do not start with white space and are tokenised as one text."""
        texts = [" " + " ".join(words[:plain])] * (plain > 0) + [" " + w for w in words[plain:]]
        first = np.concatenate([self.first.encode_to_numpy(t, disallowed_special=()) for t in texts]).astype(np.int64)
        second = np.fromiter(chain.from_iterable(pieces), np.int64)
        ends_a, ends_b = np.cumsum(self.first_sizes[first]), np.cumsum(self.second_sizes[second])
        cuts = np.union1d(ends_a, ends_b)  # every stretch between two cuts is where one pair overlaps
        a, b = np.searchsorted(ends_a, cuts), np.searchsorted(ends_b, cuts)
        links = (first[a] * self.width + second[b]).tobytes()
        shared = cuts[(ends_a[a] == cuts) & (ends_b[b] == cuts)]
        group_a, group_b = np.searchsorted(shared, ends_a), np.searchsorted(shared, ends_b)
        names = np.concatenate([self.first_names[2 * first + (ends_a == shared[group_a])],
                                self.second_names[2 * second + (ends_b == shared[group_b])]])
        names = names[np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")].tolist()
        bounds = np.append(0, np.cumsum(sizes))
        at = np.stack([np.searchsorted(x, bounds, "right") for x in (ends_a, ends_b, shared, cuts)], 1)
        heads = at.tolist()
        for word, counts, x, y in zip(words, np.diff(at, axis=0).tolist(), heads, heads[1:]):
            self[word] = b"".join(names[x[0] + x[1]:y[0] + y[1]]), *counts, links[8 * x[3]:8 * y[3]]


def align_tokens(docs: DataFrame, rank_file: str, piece_file: str, key: str = "doc_id", text: str = "text",
                 bucket_chars: int = 64_000_000) -> DataFrame:
    """(key, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) for every row.

    ``rank_file`` lists the tokens of a byte-level BPE vocabulary with their ids (A), ``piece_file`` a sentence-piece BPE model
    that puts a blank before the text (B); both must be readable on the executors. A encodes the text with the same
    blank. Token ends that A and B share cut the text into ``n_groups`` groups, whose ids ``groups_sha256`` digests in
    order (``a1,a2|b1;a3|b2``). A link is an overlapping pair of tokens. A pair's count is the number of documents
    that hold it linked. ``count_sum`` adds up the counts of a text's links, and ``n_best`` counts the links whose
    count is the highest of their A token (ties included).

    Null and empty texts, and those that a tokenizer does not give back unchanged, have no tokens: zeros and an
    empty digest. Repeated rows are documents of their own. Pairs are added up in buckets of A tokens, one more for
    every ``bucket_chars`` characters.
    """
    buckets = 16 + (docs.agg(F.sum(F.length(text))).first()[0] or 0) // bucket_chars

    def align(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = kept_by_worker(f"aligner {rank_file} {piece_file}", lambda: WordAligner(rank_file, piece_file))
        task = TaskContext.get().partitionId()
        for number, frame in enumerate(text_parts(frames, PART_BYTES)):
            ids, split = defaultdict(count().__next__), [split_words(t.decode("utf-8", "replace")) for t in frame["text"]]
            places = [np.fromiter(map(ids.__getitem__, s), np.int64, len(s)) for s in split]
            known.learn(ids)
            groups, *numbers, links = zip(*map(known.__getitem__, ids))
            whole = np.array([g is not None for g in groups])
            keep = np.array([whole[p].all() for p in places])
            places, frame = [p for p, k in zip(places, keep) if k], frame[keep]
            if not places:
                continue
            digests = [hashlib.sha256(b"".join(map(groups.__getitem__, p.tolist()))[:-1]).hexdigest() for p in places]
            sizes = np.array([len(p) for p in places])
            every, heads = np.concatenate(places), np.cumsum(sizes) - sizes
            sums = {m: np.add.reduceat(np.array(n)[every], heads) for m, n in zip(MEASURES, numbers)}
            # Each text's different pairs: all links of all its words, by their place among the part's pairs.
            counts = np.array(numbers[3])
            pairs, flat = np.unique(np.frombuffer(b"".join(links), np.int64), return_inverse=True)
            first = np.cumsum(counts) - counts
            times = counts[every]
            at = flat[np.repeat(first[every] - np.cumsum(times) + times, times) + np.arange(times.sum())]
            held, n = np.unique(np.repeat(np.repeat(np.arange(len(sizes)), sizes), times) * len(pairs) + at, return_counts=True)
            of, at = held // len(pairs), held % len(pairs)
            total = np.bincount(at, frame["copies"].to_numpy()[of], len(pairs)).astype(np.int64)
            cuts = np.searchsorted(of, np.arange(1, len(sizes)))
            block = (task << 24) + number
            yield pd.DataFrame({"block": block, "bucket": -1, "digest": frame["digest"].to_numpy(), "sha": digests,
                                "numbers": [pack_numbers(np.diff(a, prepend=0), b) for a, b in zip(np.split(at, cuts), np.split(n, cuts))],
                                **{m: s for m, s in sums.items()}})
            used = np.flatnonzero(total)
            bucket = pairs[used] // known.width % buckets
            order = np.argsort(bucket, kind="stable")
            asked = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1)
            yield pd.DataFrame({"block": block, "bucket": [bucket[x[0]] for x in asked], "digest": None, "sha": None,
                                "numbers": [pack_numbers(used[x], pairs[used[x]], total[used[x]], np.array([known.width])) for x in asked],
                                **{m: 0 for m in sums}})

    def add_up(asked: pd.DataFrame) -> pd.DataFrame:
        places, pairs, totals, width = zip(*map(unpack_numbers, asked["numbers"]))
        found, at = np.unique(np.concatenate(pairs), return_inverse=True)
        total = np.bincount(at, np.concatenate(totals)).astype(np.int64)
        token = found // width[0][0]
        heads = np.flatnonzero(np.diff(token, prepend=-1))
        best = total == np.repeat(np.maximum.reduceat(total, heads), np.diff(np.append(heads, len(found))))
        split = np.split(at, np.cumsum([len(p) for p in pairs])[:-1])
        return pd.DataFrame({"block": asked["block"], "answer": [pack_numbers(p, total[x], best[x]) for p, x in zip(places, split)]})

    def measure(texts: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        places, totals, best = map(np.concatenate, zip(*map(unpack_numbers, answers["answer"])))
        total, top = np.zeros((2, places.max() + 1), np.int64)
        total[places], top[places] = totals, best
        rows = [((n * top[at]).sum(), (n * total[at]).sum()) for at, n in
                ((np.cumsum(a), n) for a, n in map(unpack_numbers, texts["numbers"]))]
        texts["n_best"], texts["count_sum"] = zip(*rows)
        return texts[["digest", "sha", *MEASURES]]

    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    rows = docs.select(F.col(key).alias("key"), text_bytes(text).alias("text"))
    texts = rows.where(F.length("text") > 0).groupBy("text").agg(F.count("*").alias("copies"))
    counters = ", ".join(f"{m} long" for m in MEASURES[:4])
    table = stored(texts.select("text", "copies", digest).mapInPandas(
        align, f"block long, bucket int, digest binary, sha string, numbers binary, {counters}"), "aligned_texts")
    answers = (table.where("bucket >= 0").select("block", "bucket", "numbers").groupBy("bucket")
               .applyInPandas(add_up, "block long, answer binary"))
    measured = (table.where("bucket < 0").groupBy("block").cogroup(answers.groupBy("block"))
                .applyInPandas(measure, "digest binary, sha string, " + ", ".join(f"{m} long" for m in MEASURES)))
    return (rows.select("key", digest).join(measured, "digest", "left")
            .select(F.col("key").alias(key), *[F.coalesce(m, F.lit(0)).cast("long").alias(m) for m in MEASURES],
                    F.coalesce("sha", F.lit("")).alias("groups_sha256")))
