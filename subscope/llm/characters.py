"""Unicode categories of all code points as an array."""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import numpy as np


@lru_cache(maxsize=1)
def categories() -> np.ndarray:
    """First letter of each code point's general category, as its ASCII code."""
    names = "".join(unicodedata.category(chr(c))[0] for c in range(0x110000))
    return np.frombuffer(names.encode(), np.uint8)


def code_points(text: str) -> np.ndarray:
    """The text as an array of code points."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
