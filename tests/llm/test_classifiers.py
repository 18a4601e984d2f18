"""Learned operators: accuracy on made-up texts that training has not seen."""

import random

import pandas as pd
from pyspark.sql import functions as F

from subscope.llm import language, toxicity
from tests.llm.helpers import docs, prose

ODD = [(900, None), (901, ""), (902, "12 !?"), (902, "12 !?"), (None, "some words here"), (903, "long text " * 50_000)]


def language_rows(seed, n):
    """Texts of two made-up languages with other syllables."""
    draw = random.Random(seed)
    syllables = {"aa": ["ka", "to", "mi", "ñu"], "bb": ["schr", "and", "ung", "ö"]}
    rows = []
    for i in range(n):
        lang = ("aa", "bb")[i % 2]
        rows.append((i, " ".join("".join(draw.choices(syllables[lang], k=3)) for _ in range(15)), lang))
    return rows


def test_language(spark):
    train = spark.createDataFrame([*language_rows(1, 60), (0, None, "aa"), (1, "ka", None)], "doc_id long, text string, lang string")
    profiles = language.prototypes(train)
    assert list(profiles) == ["aa", "bb"]
    test = language_rows(2, 40)
    frame = docs(spark, [(i, t) for i, t, _ in test] + ODD)
    found = frame.select("doc_id", language.identify(F.col("text"), profiles).alias("r")).select("doc_id", "r.*").collect()
    assert len(found) == 40 + len(ODD) and all(0 <= row.score <= 1 for row in found)
    assert [row.lang_pred for row in found[:40]] == [lang for _, _, lang in test]
    assert [row.lang_pred for row in found[40:44]] == ["und"] * 4
    nothing = language.prototypes(train.limit(0))
    assert nothing == {} and frame.select(language.identify(F.col("text"), nothing).alias("r")).where("r.lang_pred <> 'und'").count() == 0


def test_toxicity(spark):
    # "blorp" and "zug" stand for insults; the texts are made up.
    draw = random.Random(4)
    rows, labels = [], []
    for i in range(600):
        words = prose(i, 60, 400)
        toxic = i % 5 == 0
        if toxic:
            words[draw.randrange(60)] = draw.choice(["Blorp!", "zug,"])
        rows.append((i, " ".join(words)))
        labels.append((i, 1 if toxic else 0))
    labels += [(0, 1), (5000, 1), (None, 1), (7, None)]
    known = spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.fit(docs(spark, rows[:400]), known.where("doc_id < 400 or doc_id is null"))
    scores = model.score(pd.Series([text for _, text in rows[400:]]))
    assert [bool(score >= 0.7) for score in scores] == [i % 5 == 0 for i in range(400, 600)]
    found = docs(spark, ODD).select(toxicity.toxicity(F.col("text"), model).alias("s")).collect()
    assert all(0 <= row.s < 0.7 for row in found)
    empty = toxicity.fit(docs(spark, []), known.limit(0))
    assert 0 <= empty.score(pd.Series([None, "any"])).max() < 0.7
