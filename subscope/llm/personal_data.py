"""Personal data in text: fixed forms, and identifiers found by their context.

E-mail addresses, IP addresses, card and phone numbers have forms of their own.
Keys, tokens and account numbers have none, but the words before them give them
away.  Seeds, such as long hexadecimal keys and the fixed forms, induce patterns
from the words before them.  Patterns and the identifiers behind them form a graph:
a pattern is as sure as its identifiers are on average, an identifier as sure as its
best pattern.  After some rounds the sure patterns find identifiers that no seed
covers.  All of it is DataFrame expressions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subscope.llm.scratch import Scratch, documents

SPAN = "array<struct<start:int,end:int,value:string>>"


class Form(NamedTuple):
    """A kind of data: its pattern, a cheap test that rows pass first, and the digits
    that a match must have."""

    kind: str
    pattern: str
    needs: str


# A match starts where a run of its characters does, or where the last match ended.
# With possessive repeats that keeps matching linear and free of recursion.
FORMS = (
    Form(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    Form("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]++\.[0-9]"),
    Form("card", r"[0-9](?:[\x20-]?[0-9])++", r"[0-9](?:[\x20-]?[0-9]){15}"),
    Form("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]"),
)

#: A token of letters, digits and dashes with a digit and eight characters or more.
IDENTIFIER = r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{8,}+"
#: Seeds without a fixed form: hexadecimal keys.
KEY = r"^(?=.*[0-9])(?=.*[A-Fa-f])[0-9A-Fa-f]{32,}$"
#: Code points before an identifier that can be part of its pattern.
CONTEXT = 40


def matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches with their code points, end exclusive.

    The texts between the matches give their places.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.lit([]).cast(SPAN).alias("spans"))

    def add(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["value"])
        span = F.struct(begin.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(
        F.slice(between, 1, F.size(found)), found, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value"))
    )
    return F.aggregate(pairs, start, add, lambda state: state["spans"])


def valid(kind: str, value: Column) -> Column:
    """Whether a match of a kind's pattern counts."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        # Parts of up to three digits after leading zeros compare as numbers.
        return F.forall(
            F.split(value, r"\."),
            lambda part: (F.length(F.ltrim(part, F.lit("0"))) <= 3)
            & (F.coalesce(F.ltrim(part, F.lit("0")).try_cast("int"), F.lit(0)) <= 255),
        )
    if kind == "card":
        return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def fixed_forms(text: Column) -> list[Column]:
    """One array of spans per entry of FORMS, named after its kind."""
    none = F.lit([]).cast(SPAN)
    return [
        F.when(text.rlike(form.needs), F.filter(matches(text, form.pattern), lambda s: valid(form.kind, s["value"])))
        .otherwise(none)
        .alias(form.kind)
        for form in FORMS
    ]


def context_of(text: Column, start: Column) -> Column:
    """The two words before a place with what follows them, in lower case, digits as 0."""
    first = F.greatest(start - CONTEXT, F.lit(0))
    before = F.lower(F.substring(text, first + 1, start - first))
    return F.regexp_replace(F.regexp_extract(before, r"(\S+\s+\S*\s*\S*)$", 1), "[0-9]+", "0")


def personal_data(
    docs: DataFrame, scratch: Scratch, least: int = 5, confidence: float = 0.8, rounds: int = 3
) -> DataFrame:
    """Find personal data in ``docs(doc_id, text)``.

    Returns ``(doc_id, text_key, email, ip, card, phone, id)``, one row per row of
    ``docs``: arrays of spans (start, end, value) in code points, end exclusive.
    ``id`` holds every key, wherever it stands, and identifiers found by context: a
    pattern counts once it has ``least`` different identifiers and the score
    ``confidence`` after ``rounds`` rounds.  They never overlap the other spans.  text_key is ``xxhash64(text)``.

    A null or empty text has no spans.  Repeated rows have equal results, and copies
    of an identifier count once, so copied texts cannot make a pattern sure.  Other
    columns are ignored.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.coalesce("text", F.lit("")).alias("text"))
    kinds = [form.kind for form in FORMS]
    tokens = F.when(F.col("text").rlike("[0-9]"), matches(F.col("text"), IDENTIFIER)).otherwise(F.lit([]).cast(SPAN))
    found = scratch.keep(
        texts.select("doc_id", "text_key", "text", *fixed_forms(F.col("text")), tokens.alias("tokens")).select(
            "doc_id",
            "text_key",
            *kinds,
            F.transform(
                F.concat(
                    F.transform(F.concat(*kinds), lambda s: F.struct(s.start, s.end, s.value, F.lit(True).alias("known"))),
                    F.transform("tokens", lambda s: F.struct(s.start, s.end, s.value, F.lit(False).alias("known"))),
                ),
                lambda s: F.struct(s.start, s.end, s.value, s.known, context_of(F.col("text"), s.start).alias("pattern")),
            ).alias("instances"),
        )
    )
    spans = (
        found.where(F.size("instances") > 0)
        .select("text_key", F.explode("instances").alias("one"))
        .select("text_key", "one.*")
    )
    edges = scratch.keep(
        spans.where("pattern <> ''")
        .groupBy("pattern", "value")
        .agg(F.bool_or(F.col("known") | F.col("value").rlike(KEY)).alias("seed"))
    )
    sure = _sure_patterns(edges, scratch, least, confidence, rounds)
    unknown, place = spans.where("not known"), ["text_key", "start", "end", "value"]
    discovered = (
        unknown.join(sure, "pattern")
        .select(*place)
        .union(unknown.where(F.col("value").rlike(KEY)).select(*place))
        .distinct()
        .groupBy("text_key")
        .agg(F.array_sort(F.collect_list(F.struct("start", "end", "value"))).alias("more"))
    )
    apart = F.filter(
        F.coalesce("more", F.lit([]).cast(SPAN)),
        lambda s: ~F.exists(F.concat(*kinds), lambda known: (known.start < s.end) & (s.start < known.end)),
    )
    return found.drop("instances").join(discovered, "text_key", "left").select(
        "doc_id", "text_key", *kinds, apart.alias("id")
    )


def _sure_patterns(edges: DataFrame, scratch: Scratch, least: int, confidence: float, rounds: int) -> DataFrame:
    """Patterns of ``edges(pattern, value, seed)`` that reach the confidence."""
    scored = edges.withColumn("score", F.col("seed").cast("double"))
    for _ in range(rounds):
        patterns = scored.groupBy("pattern").agg(F.avg("score").alias("sure"), F.count("*").alias("support"))
        # An identifier takes the score of its best pattern that has enough support.
        best = (
            edges.join(patterns.where(F.col("support") >= least), "pattern")
            .groupBy("value")
            .agg(F.max("sure").alias("best"))
        )
        score = F.when(F.col("seed"), 1.0).otherwise(F.coalesce("best", F.lit(0.0)))
        scored = scratch.keep(edges.join(best, "value", "left").select("pattern", "value", "seed", score.alias("score")))
    return (
        scored.groupBy("pattern")
        .agg(F.avg("score").alias("sure"), F.count("*").alias("support"))
        .where((F.col("support") >= least) & (F.col("sure") >= confidence))
        .select("pattern")
    )


def redact(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` with each span of ``found`` replaced by its kind, such as ``[EMAIL]``.

    Spans of different kinds that overlap become one, named after the first.  Rows
    without personal data are unchanged, and so are all other columns.
    """
    kinds = [*(form.kind for form in FORMS), "id"]
    named = F.array_sort(
        F.concat(
            *(F.transform(kind, lambda s: F.struct(s.start, s.end, F.lit(f"[{kind.upper()}]").alias("name"))) for kind in kinds)
        )
    )
    spans = (
        found.select(F.col("text_key").alias("key"), named.alias("spans"))
        .where(F.size("spans") > 0)
        .dropDuplicates(["key"])
    )

    def replace(state: Column, span: Column) -> Column:
        apart = span.start >= state.at
        gap = F.substring(docs.text, state.at + 1, F.greatest(span.start - state.at, F.lit(0)))
        return F.struct(
            F.greatest(span.end, state.at).alias("at"),
            F.when(apart, F.concat(state.parts, F.array(gap, span["name"]))).otherwise(state.parts).alias("parts"),
        )

    start = F.struct(F.lit(0).alias("at"), F.lit([]).cast("array<string>").alias("parts"))
    clean = F.aggregate(
        spans.spans,
        start,
        replace,
        lambda state: F.concat(F.array_join(state.parts, ""), F.substring(docs.text, state.at + 1, F.length(docs.text))),
    )
    return docs.join(spans, F.xxhash64(docs.text) == spans.key, "left").select(
        *(
            F.when(spans.key.isNull(), docs.text).otherwise(clean).alias("text") if name == "text" else docs[name]
            for name in docs.columns
        )
    )


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal_data(documents(spark, folder), Scratch(spark, "personal-data"))

    def listed(kinds: list[str]) -> Column:
        named = [
            F.transform(k, lambda s: F.concat_ws(":", F.lit(k), s.start.cast("string"), s.end.cast("string")))
            for k in kinds
        ]
        return F.array_join(F.concat(*named), ",")

    base = [form.kind for form in FORMS]
    return found.select(
        "doc_id",
        *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in base),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed([*base, "id"]).alias("spans"),
    )
