"""Rows of packed data: texts taken in parts of bounded size, and number arrays as small binary values."""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard


def text_parts(frames: Iterator[pd.DataFrame], size: int, text: str = "text") -> Iterator[pd.DataFrame]:
    """The rows of all ``frames`` in parts of about ``size`` text bytes; a longer text has a part of its own."""
    waiting, held = [], 0
    for frame in frames:
        lengths = frame[text].map(len)
        for _, part in frame.groupby((held + lengths.cumsum()) // size, sort=False):
            waiting.append(part)
            held += int(lengths[part.index].sum())
            if held >= size:
                yield pd.concat(waiting, ignore_index=True)
                waiting, held = [], 0
    if waiting:
        yield pd.concat(waiting, ignore_index=True)


def pack_numbers(*arrays: np.ndarray) -> bytes:
    """Arrays of whole numbers from 0, in the narrowest types that hold them, compressed."""
    return zstandard.compress(pickle.dumps([a.astype(np.min_scalar_type(int(a.max(initial=0)))) for a in arrays]), 1)


def unpack_numbers(data: bytes) -> list[np.ndarray]:
    return [a.astype(np.int64) for a in pickle.loads(zstandard.decompress(data))]
