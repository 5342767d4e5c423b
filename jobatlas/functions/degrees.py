"""Keyword-based rules for labelling a page with the degree it mentions."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import asdict, dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobatlas import defaults
from jobatlas.functions import markup
from jobatlas.functions.constants import collection_literal
from jobatlas.functions.text import NON_WORD


@dataclass(frozen=True)
class Keywords:
    """Keywords that identify each degree type.

    Matching is whole-word and ASCII case-insensitive. Context is ignored, so "40 ms" also matches.
    """

    phd: tuple[str, ...] = ("phd", "p.hd", "ph.d", "p.h.d")
    ms: tuple[str, ...] = ("ms", "m.s")
    undergrad: tuple[str, ...] = ("degree", "bachelors", "bs", "b.s")

    def __post_init__(self) -> None:
        if any(not word.strip() or "\n" in word for word in self.all()):
            raise ValueError("A keyword must be one line of text that is not blank.")

    def all(self) -> tuple[str, ...]:
        return (*self.phd, *self.ms, *self.undergrad)

    def plus(
        self,
        phd: Iterable[str] = (),
        ms: Iterable[str] = (),
        undergrad: Iterable[str] = (),
    ) -> Keywords:
        return Keywords(
            (*self.phd, *phd), (*self.ms, *ms), (*self.undergrad, *undergrad)
        )


STANDARD_KEYWORDS = Keywords()
EXTENDED_KEYWORDS = STANDARD_KEYWORDS.plus(
    phd=("doctorate", "doctoral"),
    ms=("master", "masters", "msc"),
    undergrad=("bachelor", "bsc"),
)


def contains_keyword(text: Column, words: tuple[str, ...]) -> Column:
    """Check whether ``text`` contains any of ``words`` with no adjacent letter, digit or underscore."""
    if not words:
        return F.lit(False)
    return text.rlike(
        rf"(?i)(?:\A|{NON_WORD})(?:{_regex_alternation(words)})(?:\z|{NON_WORD})"
    )


def may_contain_keyword(node: Column, keywords: Keywords) -> Column:
    """Cheaply prefilter raw nodes for keywords, with no false negatives and few false positives."""
    words = keywords.all()
    first_chars = re.escape("".join(sorted({"&", *(word[0] for word in words)})))
    entity_regex = markup.entity_pattern("".join(words))
    # A leading character class lets the regex engine reject most positions in one step.
    suffix_regex = _regex_alternation(sorted({word[1:] for word in words}))
    return node.rlike(
        rf"(?i)[{first_chars}](?:(?<![a-z].)(?:{suffix_regex})(?![a-z])|(?<=&){entity_regex})"
    )


def extract_degree_types(
    node: Column, keywords: Keywords = STANDARD_KEYWORDS
) -> Column:
    """Return an array of the degree types ('phd', 'ms', 'undergrad') mentioned in a node's text."""
    matches = [
        F.when(contains_keyword(node, words), degree_type)
        for degree_type, words in asdict(keywords).items()
    ]
    return F.array_compact(F.array(*matches))


def extract_evidence_text(
    text: Column, keywords: Keywords = STANDARD_KEYWORDS
) -> Column:
    """Return the decoded page nodes that may mention a degree, joined by newlines.

    A prefilter discards nearly all nodes, so only a few need decoding and exact matching.
    """
    return markup.join_node_text(
        F.filter(
            markup.raw_nodes(text), lambda node: may_contain_keyword(node, keywords)
        )
    )


def degree_label(evidence: Column, keywords: Keywords = STANDARD_KEYWORDS) -> Column:
    """Label a page from its ``extract_evidence_text`` output. Graduate degrees take precedence over undergraduate."""
    has_phd = contains_keyword(evidence, keywords.phd)
    has_ms = contains_keyword(evidence, keywords.ms)
    return (
        F.when(has_ms, F.when(has_phd, "ms/phd").otherwise("ms"))
        .when(has_phd, "phd")
        .when(contains_keyword(evidence, keywords.undergrad), "undergrad")
        .otherwise("unknown")
    )


def degree_rank(label: Column) -> Column:
    """Return a label's 1-based position in the bar chart, or null if it is not in ``defaults.DEGREES``."""
    return collection_literal(
        {degree: rank for rank, degree in enumerate(defaults.DEGREES, 1)},
        "map<string, int>",
    )[label]


def degree_color(label: Column) -> Column:
    """Return a label's chart colour, or null if it is not in ``defaults.DEGREES``."""
    return collection_literal(defaults.DEGREE_COLORS, "map<string, string>")[label]


def _regex_alternation(words: Iterable[str]) -> str:
    return "|".join(map(re.escape, words))
