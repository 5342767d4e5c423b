"""Extract the main text from web pages with two-pass block classification.

The first pass classifies each block independently by length, stop-word density and link density, leaving
short and near-good blocks unresolved. The second pass labels those from their nearest resolved neighbours;
see Pomikálek, "Removing Boilerplate and Duplicate Content from Web Corpora" (2011). Ads and user
comments resemble prose, so blocks that the markup identifies as boilerplate are labelled bad. Both passes
run over the whole page. Article markup is only a hint that can add blocks but never remove them: blocks in
an article are reclassified with relaxed rules, treating the article's boundaries as good neighbours.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import accumulate, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from jobatlas.llm.batches import arrow_map
from jobatlas.llm.expressions import text_or_empty
from jobatlas.llm.frames import with_struct_fields
from jobatlas.llm.html_blocks import Block, parse_blocks

# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he in is it not of on or that the they this to was we with you
    als am auch auf das dem den der des die ein eine es für im in ist mit nicht sich sie sind und von wird zu
    à au avec ce dans de des du elle en est et il la le les ne ou par pas pour que qui se sur un une
    a al como con de del el en es la las lo los no o para por que se su un una y
    """.split())

GOOD = "good"
NEAR_GOOD = "near good"
SHORT = "short"
BAD = "bad"

EXTRACTION_TYPE = pa.struct(
    {
        "text": pa.string(),
        "n_chars": pa.int64(),
        "n_blocks": pa.int64(),
        "n_kept_blocks": pa.int64(),
    }
)


class BlockRules(NamedTuple):
    """Classification thresholds. Lengths are in characters; link density is per character, stop-word density per word."""

    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.1
    high_stop_density: float = 0.2
    max_link_density: float = 0.3
    max_link_density_in_article: float = 0.7
    stop_words: frozenset[str] = STOP_WORDS


def with_main_text(
    pages: DataFrame, rules: BlockRules = BlockRules(), separator: str = " "
) -> DataFrame:
    """Add ``text`` (the content blocks of ``html`` joined by ``separator``), ``n_chars`` and block counts.

    Each page is parsed in full, without a shuffle. A page that is null, empty or has no content blocks
    yields an empty string. All rows are preserved, including duplicates, and empty input gives an empty
    result. Existing columns are preserved unless an output column has the same name.
    """

    def extract_main_text(page: str) -> tuple:
        blocks = parse_blocks(page.removeprefix("\ufeff"))
        content_blocks = select_content_blocks(blocks, rules)
        text = separator.join(block.text for block in content_blocks)
        return text, len(text), len(blocks), len(content_blocks)

    return with_struct_fields(
        pages, arrow_map(extract_main_text, EXTRACTION_TYPE)(text_or_empty("html"))
    )


def select_content_blocks(
    blocks: list[Block], rules: BlockRules = BlockRules()
) -> list[Block]:
    """Select content blocks page-wide, then add those found by reclassifying their containers and marked articles."""
    content_indices = _select_content_indices(
        blocks, range(len(blocks)), rules, in_article=False
    )
    article_indices = _find_marked_article_blocks(blocks, rules)
    for candidate_indices in (
        _find_unmarked_article_blocks(blocks, content_indices),
        [i for i in article_indices if not blocks[i].place.furniture],
    ):
        content_indices |= _select_content_indices(
            blocks, candidate_indices, rules, in_article=True
        )
    content_indices = content_indices or _select_content_indices(
        blocks,
        _find_article_in_boilerplate(blocks, article_indices),
        rules,
        in_article=True,
    )
    return [blocks[i] for i in sorted(content_indices)]


def classify_block(block: Block, rules: BlockRules, in_article: bool = False) -> str:
    """Classify a block in isolation. In articles, low stop-word density leaves it unresolved, to allow tables and code."""
    context, length = block.place, len(block.text)
    max_link_density = (
        rules.max_link_density_in_article if in_article else rules.max_link_density
    )
    if (context.furniture and not in_article) or (
        context.header and not context.heading
    ):
        return BAD
    if _is_link_heavy(block, max_link_density) and not (in_article and context.heading):
        return BAD
    if length < rules.short_length:
        return NEAR_GOOD if context.heading else SHORT
    words = block.text.lower().split()
    stop_density = sum(
        word.rstrip(".,;:!?") in rules.stop_words for word in words
    ) / len(words)
    if stop_density >= rules.high_stop_density and (
        length > rules.long_length or in_article
    ):
        return GOOD
    return (
        NEAR_GOOD
        if stop_density >= rules.low_stop_density or in_article or context.heading
        else BAD
    )


def propagate_labels(labels: list[str], edge: str) -> list[str]:
    """Resolve near-good and short labels from their neighbours. ``edge`` is the label assumed beyond both ends.

    A near-good block becomes good if it has a good neighbour or no block is good. A short block then needs
    one good neighbour in an article and two elsewhere, since a short trailing line is rarely main content.
    """
    no_good_blocks = GOOD not in labels
    labels = [
        (
            (GOOD if GOOD in neighbours or no_good_blocks else BAD)
            if label == NEAR_GOOD
            else label
        )
        for label, *neighbours in _with_neighbour_labels(labels, edge)
    ]
    min_good_neighbours = 1 if edge == GOOD else 2
    return [
        (
            (GOOD if neighbours.count(GOOD) >= min_good_neighbours else BAD)
            if label == SHORT
            else label
        )
        for label, *neighbours in _with_neighbour_labels(labels, edge)
    ]


def _find_marked_article_blocks(blocks: list[Block], rules: BlockRules) -> list[int]:
    """Return the indices of blocks in marked articles, skipping link-only sections, which are just navigation."""
    article_indices = []
    for in_article, group in groupby(
        enumerate(blocks), lambda indexed_block: indexed_block[1].place.article
    ):
        if in_article:
            article_blocks, max_link_density = (
                list(group),
                rules.max_link_density_in_article,
            )
            content_depths = {
                block.place.furniture
                for _, block in article_blocks
                if not _is_link_heavy(block, max_link_density)
            }
            article_indices += [
                i
                for i, block in article_blocks
                if block.place.furniture in content_depths
            ]
    return article_indices


def _find_unmarked_article_blocks(
    blocks: list[Block], content_indices: set[int]
) -> list[int]:
    """Return the ``content_indices`` outside marked articles, plus the indices of other blocks in the same containers."""
    contexts = {
        i: block.place
        for i, block in enumerate(blocks)
        if not (block.place.article or block.place.furniture)
    }
    container_ids = {
        context.box
        for i, context in contexts.items()
        if i in content_indices and not context.heading
    } - {None}
    return [
        i
        for i, context in contexts.items()
        if i in content_indices or context.box in container_ids
    ]


def _find_article_in_boilerplate(
    blocks: list[Block], article_indices: list[int]
) -> list[int]:
    """As a fallback, find an article with a heading that a class like 'content-sidebar' mislabelled as boilerplate."""
    min_depth = min(
        (blocks[i].place.furniture for i in article_indices if blocks[i].place.heading),
        default=None,
    )
    return [i for i in article_indices if blocks[i].place.furniture == min_depth]


def _is_link_heavy(block: Block, max_link_density: float) -> bool:
    return block.link_chars > max_link_density * len(block.text)


def _select_content_indices(
    blocks: list[Block],
    candidate_indices: Sequence[int],
    rules: BlockRules,
    in_article: bool,
) -> set[int]:
    """Run both passes over the blocks at ``candidate_indices`` and return the indices labelled good."""
    labels = propagate_labels(
        [classify_block(blocks[i], rules, in_article) for i in candidate_indices],
        GOOD if in_article else BAD,
    )
    return {i for i, label in zip(candidate_indices, labels) if label == GOOD}


def _with_neighbour_labels(
    labels: list[str], edge: str
) -> Iterable[tuple[str, str, str]]:
    """Return each label with the nearest resolved (good or bad) labels before and after it."""

    def get_preceding_labels(ordered_labels: list[str]) -> list[str]:
        return list(
            accumulate(
                ordered_labels,
                lambda previous, label: label if label in (GOOD, BAD) else previous,
                initial=edge,
            )
        )[:-1]

    return zip(
        labels,
        get_preceding_labels(labels),
        reversed(get_preceding_labels(labels[::-1])),
    )
