"""String, path, query-string and JSON helpers (all JVM-side built-ins)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def norm_email(email: Column) -> Column:
    """Trimmed, lower-cased e-mail; null when blank."""
    e = F.lower(F.trim(email))
    return F.when(e != "", e)


def nonblank(c: Column) -> Column:
    return c.isNotNull() & (F.trim(c) != "")


def path_level(path: Column, sep: str, i: int) -> Column:
    """Level ``i`` (0-based) of ``path`` split on the literal ``sep``; null past the end."""
    return F.get(F.split(path, _regex_literal(sep)), i)


def _regex_literal(s: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\/" else ch for ch in s)


def query_param(query: Column, name: str) -> Column:
    """Value of the first ``name=value`` element of a ``&``-separated query
    string whose name matches exactly and whose value is non-empty."""
    parts = F.split(query, "&")
    prefix = F.lit(name + "=")
    hits = F.filter(
        parts,
        lambda e: e.startswith(prefix) & (F.length(e) > len(name) + 1),
    )
    return F.substring(F.get(hits, 0), len(name) + 2, 1 << 30)


def query_param_count(query: Column, name: str) -> Column:
    """How many elements of the query string carry the name ``name``."""
    parts = F.split(query, "&")
    return F.size(F.filter(parts, lambda e: F.split(e, "=").getItem(0) == F.lit(name)))


# Emoji code point ranges that are removed from post text: pictographs and
# symbols U+1F000-U+1FAFF, miscellaneous symbols and dingbats U+2600-U+27BF,
# arrows and symbols U+2B00-U+2BFF, variation selectors U+FE00-U+FE0F and the
# zero-width joiner U+200D.
EMOJI_RUN = "[\\x{1F000}-\\x{1FAFF}\\x{2600}-\\x{27BF}\\x{2B00}-\\x{2BFF}\\x{FE00}-\\x{FE0F}\\x{200D}]+"


def strip_emoji(text: Column) -> Column:
    """Replace every run of emoji code points by one space."""
    return F.regexp_replace(text, EMOJI_RUN, " ")
