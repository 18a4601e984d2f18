"""Readers for the raw business tables and landed API responses."""

from subscope.sources.tables import SCHEMAS, read_table

__all__ = ["SCHEMAS", "read_table"]
