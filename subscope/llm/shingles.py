"""Word shingles as 64-bit hashes, and MinHash band keys over them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash

#: Shingles that take part in one vectorised MinHash step: its table fits a CPU cache.
STEP = 512
#: Characters of text that are turned into shingles before the results are passed on.
SLICE = 4_000_000


def text_slices(batch: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Consecutive parts of a batch with about SLICE characters in column ``text``."""
    at = batch["text"].str.len().fillna(0).cumsum() // SLICE
    for _, part in batch.groupby(at.to_numpy(), sort=False):
        yield part


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word; words are runs without ASCII white space, A-Z lower-cased."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every ``width`` neighbours of at least as many hashes, in order."""
    size = len(hashes) - width + 1
    mixed = np.full(size, width, np.uint64)
    for k in range(width):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + size]
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(32)
    return mixed


def shingle_set(hashes: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of ``width``-word shingles.

    Fewer words make one shingle of the whole sequence; no words make none.
    """
    width = min(width, len(hashes))
    return np.unique(shingles(hashes, width)) if width else np.empty(0, np.uint64)


def set_digest(shingles: np.ndarray) -> int:
    """Signed 64-bit name of a shingle set."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).view(np.int64))


class MinHash:
    """Band keys of shingle sets: sets of Jaccard similarity s share at least one
    key with probability 1 - (1 - s ** rows) ** bands."""

    def __init__(self, bands: int, rows: int):
        self.bands, self.rows = bands, rows
        draw = np.random.default_rng(7)
        size = bands * rows
        self.flip = draw.integers(0, 2**32, size, np.uint32)
        self.factor = draw.integers(0, 2**32, size, np.uint32) | np.uint32(1)

    @classmethod
    def for_recall(cls, similarity: float, rows: int, missed: float) -> MinHash:
        """As few bands as let a pair at ``similarity`` go unseen with
        probability ``missed`` at most."""
        return cls(int(np.ceil(np.log(missed) / np.log1p(-(similarity**rows)))), rows)

    def keys(self, shingles: np.ndarray) -> np.ndarray:
        """One signed 64-bit key per band; empty for an empty set."""
        if not len(shingles):
            return np.empty(0, np.int64)
        least = np.full(len(self.flip), np.iinfo(np.uint32).max)
        halves = (shingles >> np.uint64(32)).astype(np.uint32)  # CPUs multiply these in bulk
        for at in range(0, len(halves), STEP):
            part = halves[at : at + STEP, None] ^ self.flip
            part *= self.factor
            np.minimum(least, part.min(axis=0), out=least)
        least = least.astype(np.uint64)
        keys = np.arange(1, self.bands + 1, dtype=np.uint64)
        for row in least.reshape(self.bands, self.rows).T:
            keys = (keys ^ row) * np.uint64(0xD6E8FEB86659FD93)
            keys ^= keys >> np.uint64(32)
        return keys.view(np.int64)
