"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A letter trigram binds its
letters' vectors, each permuted by its place, into one vector; a text bundles the
vectors of its trigrams.  A language's prototype bundles all its training texts,
and a text gets the language whose prototype has the highest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subscope.llm.characters import categories, code_points
from subscope.llm.scratch import documents

#: Length of the vectors, and letter symbols: 0 parts words, 1-26 are a-z, other
#: letters share the rest by code point.
SIZE, SYMBOLS = 512, 64
#: Characters bundled together; bounds the memory of a step.
BATCH = 400_000


@lru_cache(maxsize=1)
def symbols() -> np.ndarray:
    """The letter symbol of every code point."""
    points = np.arange(0x110000)
    table = np.where(categories() == ord("L"), 27 + points % (SYMBOLS - 27), 0).astype(np.int32)
    table[ord("a") : ord("z") + 1] = np.arange(1, 27)
    return table


def trigram_vectors(trigrams: np.ndarray) -> np.ndarray:
    """Bound vectors of trigram numbers: permuting is rolling, binding multiplying."""
    letters = np.random.default_rng(5).choice(np.array([-1, 1], np.float32), (SYMBOLS, SIZE))
    first, second, third = trigrams // SYMBOLS**2, trigrams // SYMBOLS % SYMBOLS, trigrams % SYMBOLS
    return np.roll(letters, 2, axis=1)[first] * np.roll(letters, 1, axis=1)[second] * letters[third]


def bundle(texts: list[str]) -> np.ndarray:
    """One vector per text, zero for a text without letters."""
    marks = [symbols()[code_points(f" {text.lower()} ")] for text in texts]
    owner = np.repeat(np.arange(len(texts)), [len(m) - 2 for m in marks])
    grams = np.concatenate([(m[:-2] * SYMBOLS + m[1:-1]) * SYMBOLS + m[2:] for m in marks])
    middle = grams // SYMBOLS % SYMBOLS > 0
    pairs, counts = np.unique(owner[middle] * SYMBOLS**3 + grams[middle], return_counts=True)
    trigrams, column = np.unique(pairs % SYMBOLS**3, return_inverse=True)
    table = np.zeros((len(texts), len(trigrams)), np.float32)
    table[pairs // SYMBOLS**3, column] = counts
    return table @ trigram_vectors(trigrams)


def bundles(texts: list[str]) -> Iterator[tuple[int, np.ndarray]]:
    """(offset, vectors) for runs of texts of about BATCH characters."""
    start = size = 0
    for at, text in enumerate(texts):
        if at > start and (size + len(text) > BATCH or at - start == 256):
            yield start, bundle(texts[start:at])
            start, size = at, 0
        size += len(text)
    if texts:
        yield start, bundle(texts[start:])


def prototypes(docs: DataFrame) -> dict[str, np.ndarray]:
    """Unit vector per language of ``docs(text, lang)``, from all its rows.

    Rows with a null text or language teach nothing.  What reaches the driver is
    one vector per language, whatever the number of rows.
    """

    def partial(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for frame in frames:
            langs = frame["lang"].to_numpy()
            for start, vectors in bundles(frame["text"].tolist()):
                own = langs[start : start + len(vectors)]
                # Texts weigh alike, however long they are.
                vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
                for lang in set(own):
                    sums[lang] = sums.get(lang, 0) + vectors[own == lang].sum(axis=0, dtype=np.float64)
        yield pd.DataFrame(
            [(lang, place, value) for lang, total in sums.items() for place, value in enumerate(total)],
            columns=["lang", "place", "value"],
        )

    rows = (
        docs.where("text is not null and lang is not null")
        .select("text", "lang")
        .mapInPandas(partial, "lang string, place int, value double")
        .groupBy("lang", "place")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(F.array_sort(F.collect_list(F.struct("place", "value"))).alias("profile"))
        .collect()
    )
    found = {row.lang: np.array([entry.value for entry in row.profile]) for row in rows}
    return {
        lang: vector / norm for lang, vector in sorted(found.items()) if (norm := np.linalg.norm(vector)) > 0
    }


def identify(text: Column, profiles: dict[str, np.ndarray]) -> Column:
    """Struct of the most similar language and its cosine, cut to 0..1.

    A null text, or one without a letter, is ``und`` with score 0; so is every
    text when there is no profile.  Of equal cosines the first name wins.
    """
    names = np.array([*profiles, "und"], object)
    known = np.array([*profiles.values()], np.float32).reshape(-1, SIZE)

    @F.pandas_udf("lang_pred string, score double")
    def predict(column: pd.Series) -> pd.DataFrame:
        texts = column.fillna("").tolist()
        best = np.full(len(texts), len(known))
        score = np.zeros(len(texts))
        for start, vectors in bundles(texts) if len(known) else ():
            norms = np.linalg.norm(vectors, axis=1)
            cosines = vectors @ known.T / np.maximum(norms, 1e-9)[:, None]
            some = np.flatnonzero(norms > 0)
            best[start + some] = cosines[some].argmax(axis=1)
            score[start + some] = cosines[some].max(axis=1).clip(0, 1)
        return pd.DataFrame({"lang_pred": names[best], "score": score})

    return predict(text)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document.

    Documents whose crc32 of the id leaves remainder 2 by 4 are held out of the
    profiles.  A row with a null id is never held out.
    """
    docs = documents(spark, folder)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    profiles = prototypes(docs.where(~held_out))
    return docs.select(
        "doc_id", held_out.alias("held_out"), identify(F.col("text"), profiles).alias("found")
    ).select("doc_id", "held_out", "found.*")
