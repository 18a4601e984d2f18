"""Prepare a document collection for language-model training.

``STAGES`` lists the steps in order.  Each is a function ``(spark, docs, folder)``
that returns the documents it keeps, with all their columns; the last returns token
ids.  ``run`` applies them to the ``documents`` table of a folder, writing what each
stage keeps before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscope.llm import byte_bpe, decontaminate, ngram_join, personal_data, repetition
from subscope.llm.scratch import Scratch, documents


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop short and repetitive texts; null and empty ones go too."""
    return docs.where(repetition.repetition_rules(docs.text)["kept"])


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id."""
    return ngram_join.first_of_each_group(docs, Scratch(spark, "near-duplicates"))


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    items = decontaminate.benchmark(spark, folder)
    found = decontaminate.find_items(docs, items, Scratch(spark, "decontamination"))
    leaks = found.select(F.col("text_key").alias("leaked")).distinct()
    return docs.join(leaks, F.xxhash64(docs.text) == leaks.leaked, "left_anti")


def redaction(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts with the name of its kind."""
    return personal_data.redact(docs, personal_data.personal_data(docs, Scratch(spark, "redaction")))


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every text, and the bytes they decode to."""
    return byte_bpe.encode_documents(docs, byte_bpe.ranks_file())


STAGES = [
    ("quality rules", quality),
    ("n-gram Jaccard join", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("personal data", redaction),
    ("byte-level BPE", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to the documents of ``folder``."""
    scratch = Scratch(spark, "corpus")
    docs = documents(spark, folder)
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, folder))
    return docs
