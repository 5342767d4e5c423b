"""Text column expressions shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a run of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def extract_matches(text: Column, pattern: str, group: int = 0) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), group)
