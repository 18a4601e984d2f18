"""Licence scan by canonical digests.

A text and the known licences are brought to one canonical form, without case,
punctuation, copyright lines and spelling variants.  Equal forms have equal
digests, so finding licences is a hash join on the digest of whole texts.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subscope.llm.scratch import documents

#: A line that only states who holds the copyright.
COPYRIGHT_LINE = r"^[^\p{L}]*(?:copyright[^\p{L}]*(?:\(c\)|©|<|[0-9]{4})|\(c\)|©|all rights reserved)"

#: Spellings that count as equal in licence texts.
SPELLINGS = {
    "licence": "license",
    "merchantibility": "merchantability",
    "non-infringement": "noninfringement",
    "acknowledgement": "acknowledgment",
    "authorisation": "authorization",
    "favour": "favor",
    "honour": "honor",
    "http://": "https://",
    "©": "(c)",
    "&": " and ",
}


def canonical(line: Column) -> Column:
    """Words of a line in lower case, one space apart; empty if it states a copyright."""
    form = F.lower(line)
    words = F.when(form.rlike(COPYRIGHT_LINE), "").otherwise(form)
    for spelling, usual in SPELLINGS.items():
        words = F.replace(words, F.lit(spelling), F.lit(usual))
    return F.trim(F.regexp_replace(words, r"[^\p{L}\p{N}]+", " "))


def canonical_lines(text: Column) -> Column:
    """The canonical form of every line of a text."""
    return F.transform(F.split(text, "\n"), canonical)


def digest_of(lines: Column) -> Column:
    """Digest of a text's canonical form, however its lines are broken."""
    return F.sha2(F.array_join(F.array_remove(lines, ""), " "), 256)


def known_licences(spark: SparkSession) -> DataFrame:
    """The licences that come with the library: ``(licence, text)``."""
    folder = Path(__file__).parent / "licences"
    rows = [line.split(": ", 1) for line in (folder / "notices.txt").read_text().splitlines()]
    rows += [[path.stem, path.read_text(encoding="utf-8")] for path in sorted(folder.glob("*.txt")) if path.stem != "notices"]
    return spark.createDataFrame([tuple(row) for row in rows], "licence string, text string")


def scan_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Find known licences in ``docs(doc_id, text)``.

    Returns ``(doc_id, line, licence)``: line is null where the whole text is a
    licence, else the number (from 0) of a line that is one, such as a notice at
    the end.  A text may have several rows, most have none.  Null and empty texts,
    and licences without a word, match nothing.  Repeated rows each give their
    rows; a null doc_id passes through; other columns are ignored.  Licences with
    equal canonical forms are reported under the first name.
    """
    digests = (
        known.select("licence", digest_of(canonical_lines(F.col("text"))).alias("digest"))
        .where(F.col("digest") != F.sha2(F.lit(""), 256))
        .groupBy("digest")
        .agg(F.min("licence").alias("licence"))
    )
    lines = docs.select("doc_id", canonical_lines(F.col("text")).alias("lines"))
    whole = F.array(F.struct(F.lit(None).cast("int").alias("line"), digest_of(F.col("lines")).alias("digest")))
    single = F.transform("lines", lambda line, i: F.struct(i.alias("line"), F.sha2(line, 256).alias("digest")))
    # The outer explode infers no filter, which would compute the digests twice.
    parts = F.explode_outer(F.when(F.size("lines") > 1, F.concat(whole, single)).otherwise(whole))
    return (
        lines.select("doc_id", parts.alias("part"))
        .select("doc_id", "part.*")
        .join(digests, "digest")
        .select("doc_id", "line", "licence")
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences and licence notices in every document."""
    return scan_licences(documents(spark, folder), known_licences(spark))
