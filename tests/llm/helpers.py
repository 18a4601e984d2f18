"""Small documents for the tests; all text is made up."""

from __future__ import annotations

import random

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def docs(spark, rows):
    """Documents from (doc_id, text) pairs, with nulls in the other columns."""
    return spark.createDataFrame([(i, t, None, None, None) for i, t in rows], COLUMNS)


def prose(seed: int, words: int, vocabulary: int = 3000) -> list[str]:
    """Made-up words in random order."""
    draw = random.Random(seed)
    return [f"w{draw.randrange(vocabulary)}" for _ in range(words)]
