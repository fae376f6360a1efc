"""Pack tokenised documents into fixed-length sequences: first fit decreasing, with a tournament tree over the
free room of a group's sequences."""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from likecast.llm.words import kept_by_worker, text_bytes

PUNCTUATION = b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
LATIN_WORD = re.compile("[a-zß-öø-ÿ]+").fullmatch
WORDS_KEPT = 1_000_000
WORDS_TOGETHER = 1000
TOGETHER_BYTES = 1 << 20


class WordIds:
    """Little-endian 32-bit token ids by small-letter word, for a tokenizer that never joins words.

    Unseen words are encoded together. Punctuation after letters has ids of its own, so such a word is put together
    from its two parts. Words of small Latin letters need no normalising and no splitting but at blanks, which take
    the tokenizer longer than the merges.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a Spark task has one core
        self.tokenizer, self.plain, self.known = Tokenizer.from_file(tokenizer_file), Tokenizer.from_file(tokenizer_file), {}
        self.plain.normalizer = normalizers.Sequence([])
        self.plain.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.plain.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def _encode(self, words: set[bytes]) -> None:
        names = [(w, w.decode("utf-8", "replace")) for w in words.difference(self.known)]
        plain = [n for n in names if LATIN_WORD(n[1])]
        for part in (plain[i:i + WORDS_TOGETHER] for i in range(0, len(plain), WORDS_TOGETHER)):
            ids = np.array(self.plain.encode(" ".join([n for _, n in part]), add_special_tokens=False).ids, "<u4")
            stops, packed = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist(), ids.tobytes()
            self.known.update((w, packed[x:y]) for (w, _), x, y in zip(part, [0, *stops], stops))
        other = [n for n in names if not LATIN_WORD(n[1])]
        found = self.tokenizer.encode_batch_fast([n for _, n in other], add_special_tokens=False)
        self.known.update((w, struct.pack(f"<{len(e.ids)}I", *e.ids)) for (w, _), e in zip(other, found))

    def _learn(self, words: set[bytes]) -> None:
        parts, whole = {}, set()
        for word in words:
            stem = word.rstrip(PUNCTUATION)
            if stem and stem != word and stem.decode("utf-8", "replace").isalpha():
                parts[word] = stem, word[len(stem):]
            else:
                whole.add(word)
        self._encode(whole.union(*parts.values()))
        self.known.update((word, self.known[stem] + self.known[end]) for word, (stem, end) in parts.items())

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of every text."""
        if len(self.known) >= WORDS_KEPT:
            self.known.clear()
        split = [t.lower().split() for t in texts]
        found = [list(map(self.known.get, words)) for words in split]
        gaps = [[i for i, ids in enumerate(row) if ids is None] if None in row else [] for row in found]
        self._learn({words[i] for words, at in zip(split, gaps) for i in at})
        for words, row, at in zip(split, found, gaps):
            for i in at:
                row[i] = self.known[words[i]]
        return list(map(b"".join, found))


def token_pieces(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text", length: int = 4096,
                 end_id: int = 2) -> DataFrame:
    """(key, start, length, ids, doc_tokens): every document's token ids, cut into pieces of at most ``length``.

    A document's ids are those of its whole text, then ``end_id``; ``start`` counts its ids before the piece,
    ``ids`` holds little-endian unsigned 32-bit ids. ``tokenizer_file`` must be readable on the executors and
    belong to a lower-casing tokenizer that drops white space. Null and empty texts give one piece with the end
    id; repeated rows give their own pieces.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = kept_by_worker(f"word ids {tokenizer_file}", lambda: WordIds(tokenizer_file))
        for frame in frames:
            for _, part in frame.groupby(frame["text"].map(len).cumsum() // TOGETHER_BYTES):
                rows = []
                for name, ids in zip(part["key"], known.encode(part["text"].tolist())):
                    ids += end
                    total = len(ids) // 4
                    rows += [(name, at, min(length, total - at), ids[4 * at:4 * (at + length)], total)
                             for at in range(0, total, length)]
                yield pd.DataFrame(rows, columns=["key", "start", "length", "ids", "doc_tokens"])

    slim = docs.select(F.col(key).alias("key"), text_bytes(text).alias("text"))
    kind = slim.schema["key"].dataType.simpleString()
    return slim.mapInPandas(cut, f"key {kind}, start long, length long, ids binary, doc_tokens long").withColumnRenamed(
        "key", key)


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset in it of every piece: longest first, each into the first bin with enough room.

    The leaves of the tournament tree are the bins' free room, and every inner node holds the larger of its two
    children, so the first bin that fits is found from the root in logarithmic time.
    """
    leaves = 1 << max(0, (len(lengths) - 1).bit_length())
    room = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for piece in np.argsort(-lengths, kind="stable").tolist():
        need, node = int(lengths[piece]), 1
        while node < leaves:
            node *= 2
            if room[node] < need:
                node += 1
        bins[piece], offsets[piece] = node - leaves, capacity - room[node]
        room[node] -= need
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins, offsets


def group_count(docs: DataFrame, text: str = "text", group_chars: int = 16_000_000) -> int:
    """How many groups give each about ``group_chars`` characters of text."""
    return 1 + (docs.agg(F.sum(F.length(text))).first()[0] or 0) // group_chars


def pack(pieces: DataFrame, order: list[str], groups: int, capacity: int = 4096,
         length: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each piece lies in the packed sequences.

    Pieces are dealt at random, by a hash of the ``order`` columns, to ``groups`` groups, and every group is
    packed on its own. With a number of groups that grows with the documents, groups stay small, and only their
    last sequences are partly empty. No piece may be longer than ``capacity``. Repeated rows are packed each,
    and no pieces give no rows. ``sequence_id`` and ``offset`` columns already in ``pieces`` are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset", "_group")

    def place(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(order, kind="stable", ignore_index=True)
        bins, offsets = first_fit_decreasing(frame[length].to_numpy(np.int64), capacity)
        return frame.drop(columns="_group").assign(sequence_id=frame["_group"] * (1 << 32) + bins, offset=offsets)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return (pieces.withColumn("_group", F.pmod(F.xxhash64(*order, F.lit("group")), F.lit(groups)))
            .groupBy("_group").applyInPandas(place, f"{schema}, sequence_id long, offset long"))
