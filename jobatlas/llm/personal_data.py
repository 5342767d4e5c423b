"""Detect and redact PII using regex matching, validators and context-based scoring."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobatlas.llm.batches import arrow_map
from jobatlas.llm.recognizers import RECOGNIZERS, Recognizer

SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "score": pa.float64(),
        }
    )
)

LETTERS = re.compile(r"[^\W\d_]+")


class Span(NamedTuple):
    """A detected PII span. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    score: float


class PiiDetector:
    """Detects PII as validated matches that score at least ``min_score`` or come from a ``certain`` recognizer.

    A supporting word within ``context_chars`` of a match adds ``context_weight`` to its score, and an opposing
    word subtracts the same amount. Texts without ``prefilter_pattern`` are skipped, so every match must contain it.
    """

    def __init__(
        self,
        recognizers: Sequence[Recognizer] = RECOGNIZERS,
        min_score: float = 0.5,
        context_chars: int = 40,
        context_weight: float = 0.35,
        prefilter_pattern: str = "[0-9@]",
    ):
        self.recognizers = [
            (recognizer, regex.compile(recognizer.pattern))
            for recognizer in recognizers
        ]
        self.min_score = min_score
        self.context_chars = context_chars
        self.context_weight = context_weight
        self.clue = re.compile(prefilter_pattern)

    def spans(self, text: str | None) -> list[Span]:
        """Return PII spans ordered by recognizer, then by start offset.

        A span contained in one from an earlier recognizer is dropped unless its own recognizer is ``certain``.
        """
        detected: list[Span] = []
        if text and self.clue.search(text):
            for recognizer, pattern in self.recognizers:
                validated = [
                    match.span()
                    for match in pattern.finditer(text)
                    if recognizer.confirms(match[0])
                ]
                spans = [
                    Span(
                        recognizer.kind, *bounds, self._score(recognizer, text, *bounds)
                    )
                    for bounds in validated
                ]
                if spans and not recognizer.certain:
                    spans = list(
                        _drop_contained_spans(
                            [span for span in spans if span.score >= self.min_score],
                            detected,
                        )
                    )
                detected += spans
        return detected

    def redacted(self, text: str | None) -> str | None:
        """Replace each span with a placeholder for its kind, such as ``[EMAIL]``. Overlapping spans are merged."""
        parts, position = [], 0
        for span in sorted(self.spans(text), key=lambda span: (span.start, -span.end)):
            if span.start >= position:
                parts += text[position : span.start], f"[{span.kind.upper()}]"
            position = max(position, span.end)
        return "".join(parts) + text[position:] if parts else text

    def _score(self, recognizer: Recognizer, text: str, start: int, end: int) -> float:
        context = f"{text[max(start - self.context_chars, 0) : start]} {text[end : end + self.context_chars]}"
        words = set(LETTERS.findall(context.lower()))
        support = bool(words & set(recognizer.supporting.split())) - bool(
            words & set(recognizer.opposing.split())
        )
        return round(
            min(max(recognizer.score + support * self.context_weight, 0.0), 1.0), 6
        )


def with_pii_spans(
    documents: DataFrame, detector: PiiDetector = PiiDetector()
) -> DataFrame:
    """Add a ``spans`` column with the ``kind``, ``start``, ``end`` and ``score`` of each PII match in ``text``.

    Each text is scanned in full, without a shuffle. Null and empty texts have no spans. All rows are
    preserved, including duplicates, and empty input produces an empty result. An existing ``spans`` column
    is overwritten; other columns are unchanged.
    """
    return documents.withColumn(
        "spans", arrow_map(detector.spans, SPANS_TYPE)(F.make_valid_utf8("text"))
    )


def redact(documents: DataFrame, detector: PiiDetector = PiiDetector()) -> DataFrame:
    """Redact the spans that ``with_pii_spans`` detects in ``text``, preserving all rows, columns and nulls."""
    return documents.withColumn(
        "text", arrow_map(detector.redacted, pa.string())(F.make_valid_utf8("text"))
    )


def _drop_contained_spans(
    spans: list[Span], existing_spans: list[Span]
) -> Iterator[Span]:
    sorted_existing = sorted(existing_spans, key=lambda span: span.start)
    max_ends = list(accumulate((span.end for span in sorted_existing), max, initial=0))
    for span in spans:
        if (
            span.end
            > max_ends[
                bisect_right(sorted_existing, span.start, key=lambda other: other.start)
            ]
        ):
            yield span
