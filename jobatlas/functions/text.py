"""Normalization and tokenization of short texts."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Defined explicitly because the meaning of \W and \b differs between Java versions.
NON_WORD = r"[^\p{L}\p{N}_]"


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_text(text: Column) -> Column:
    """Lowercase ASCII letters, collapse ASCII whitespace to single spaces, and trim."""
    return ascii_lower(F.trim(F.regexp_replace(text, r"\s+", " ")))


def distinct_values(values: Column | str) -> Column:
    """Return the distinct non-null elements of an array."""
    return F.array_except(values, F.array(F.lit(None)))


def words(text: Column) -> Column:
    """Tokenize text into lowercase words, preserving 'c++' and 'c#'. Null input returns an empty array."""
    lowercased = F.lower(F.coalesce(text, F.lit("")))
    return F.regexp_extract_all(lowercased, F.lit(r"[\p{L}\p{M}\p{N}]+[+#]*"), 0)


def bigrams(tokens: Column) -> Column:
    """Return each pair of adjacent tokens, joined by a space."""
    n_bigrams = F.greatest(F.size(tokens) - 1, F.lit(0))
    return F.zip_with(
        F.slice(tokens, 1, n_bigrams),
        F.slice(tokens, 2, n_bigrams),
        lambda a, b: F.concat_ws(" ", a, b),
    )
