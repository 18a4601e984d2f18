"""SQL statements of query results over the raw tables.

Each ``<query>.sql`` file in this folder states, in plain SQL over the raw
tables registered as views under their own names, what the query of the same
name returns.  The tests run them with an independent SQL engine and compare.
"""

from __future__ import annotations

from importlib import resources


def load_sql() -> dict[str, str]:
    """Map query name -> SQL text for every statement in this folder."""
    out = {}
    for f in resources.files(__name__).iterdir():
        if f.name.endswith(".sql"):
            out[f.name[:-4]] = f.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
