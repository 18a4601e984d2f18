"""Toxicity scores by non-negative positive-unlabelled learning.

Confirmed toxic texts are the positives; all other text is unlabelled, neither
toxic nor clean.  With the class prior p, the risk of calling a text clean is its
mean over unlabelled texts less p times its mean over positives.  That estimate
must not fall below zero; where it would, the step goes the other way, so the
classifier cannot gain by memorising the unlabelled texts.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subscope.llm.scratch import documents

#: Buckets that words are hashed to.
BUCKETS = 1 << 18
#: Lower-cases A-Z and blanks out ASCII punctuation, so that "Word!" equals "word".
PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def features(text: str | None) -> np.ndarray:
    """Sorted distinct buckets of a text's words."""
    words = set((text or "").encode("utf-8", "surrogatepass").translate(PLAIN).split())
    return np.unique(np.fromiter((zlib.crc32(w) % BUCKETS for w in words), np.int32, len(words)))


@dataclass
class Classifier:
    """Linear model over word buckets."""

    weights: np.ndarray
    bias: float

    def score(self, texts: pd.Series) -> np.ndarray:
        """Chance that each text is toxic; a null or empty text has the bias alone."""
        margins = np.array([self.weights[features(text)].sum() for text in texts]) + self.bias
        return 1 / (1 + np.exp(-np.clip(margins, -50, 50)))


def train(
    positive: list[np.ndarray],
    unlabelled: list[np.ndarray],
    prior: float,
    steps: int = 400,
    rate: float = 0.1,
    sparsity: float = 5e-4,
    least_texts: int = 10,
) -> Classifier:
    """Fit a sparse linear classifier to the non-negative PU risk with logistic loss.

    Buckets seen in fewer than ``least_texts`` texts have no weight.  Without
    positives every text scores the prior, which is kept within (0, 1).
    """
    prior = min(max(prior, 1e-4), 1 - 1e-4)
    start = float(np.log(prior / (1 - prior)))
    weights = np.zeros(BUCKETS)
    if not positive or not unlabelled:
        return Classifier(weights, start)
    texts = positive + unlabelled
    cells = np.concatenate(texts)
    rows = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    seen = np.bincount(cells, minlength=BUCKETS)
    kept = seen[cells] >= least_texts
    used, cells = np.unique(cells[kept], return_inverse=True)
    rows = rows[kept]
    n = len(positive)
    is_positive = np.arange(len(texts)) < n
    share = np.where(is_positive, prior / n, 1 / len(unlabelled))
    w = np.zeros(len(used) + 1)
    w[-1] = start
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        margin = np.bincount(rows, w[cells], len(texts)) + w[-1]
        chance = 1 / (1 + np.exp(-np.clip(margin, -50, 50)))
        as_clean = np.logaddexp(0, margin) * share
        clean_risk = as_clean[~is_positive].sum() - as_clean[is_positive].sum()
        # Slopes of calling positives toxic, and of the corrected clean risk.
        toxic_slope = np.where(is_positive, (chance - 1) * share, 0)
        clean_slope = np.where(is_positive, -chance, chance) * share
        slope = toxic_slope + clean_slope if clean_risk >= 0 else -clean_slope
        gradient = np.append(np.bincount(cells, slope[rows], len(used)), slope.sum())
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        scale = rate / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
        w -= scale * mean / (1 - 0.9**step)
        # Words that don't earn their place go to zero.
        w[:-1] = np.sign(w[:-1]) * np.maximum(np.abs(w[:-1]) - sparsity * scale[:-1], 0)
    weights[used] = w[:-1]
    return Classifier(weights, float(w[-1]))


def fit(docs: DataFrame, labels: DataFrame, positives: int = 5000, unlabelled: int = 10_000) -> Classifier:
    """Train on ``docs(doc_id, text)`` with ``labels(doc_id, toxic)``.

    The positives are up to ``positives`` texts labelled 1, the unlabelled ones up
    to ``unlabelled`` texts of any kind, both chosen by a hash of the id; these
    bounds hold what reaches the driver.  The class prior is the share of 1 among
    all labels that are not null.
    """
    buckets = F.pandas_udf(lambda texts: texts.map(lambda t: features(t).tolist()), "array<int>")
    prior = labels.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    toxic = labels.where("toxic = 1").select("doc_id").distinct()
    order = F.xxhash64("doc_id")

    def sample(rows: DataFrame, size: int) -> list[np.ndarray]:
        chosen = rows.select("doc_id").orderBy(order, "doc_id").limit(size).distinct()
        found = docs.select("doc_id", "text").join(chosen, "doc_id").select(buckets("text").alias("cells"))
        return [np.array(row.cells, np.int32) for row in found.orderBy("cells").collect()]

    return train(sample(toxic, positives), sample(docs, unlabelled), prior)


def toxicity(text: Column, model: Classifier) -> Column:
    """Score a text column with a trained classifier."""
    session = SparkSession.getActiveSession()
    shared = session.sparkContext.broadcast(model)  # BUCKETS weights, whatever the input
    return F.pandas_udf(lambda texts: pd.Series(shared.value.score(texts)), "double")(text)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, and whether it reaches 0.7.

    Ids whose crc32 leaves remainder 1 by 3 are held out of training.
    """
    docs = documents(spark, folder)
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = fit(docs.where(~held_out), labels.where(~held_out))
    return docs.select(
        "doc_id", held_out.alias("held_out"), toxicity(F.col("text"), model).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
