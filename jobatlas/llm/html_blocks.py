"""Parse HTML into text blocks with their markup context. Runs on executors, in time linear in the page size."""

from __future__ import annotations

import html
import re
from collections import Counter
from itertools import count
from typing import NamedTuple

# Inline elements. Any other tag ends a block.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
# Elements that have no content and no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements that group related paragraphs.
CONTAINER_TAGS = frozenset(("div", "section"))
# Maps elements with optional end tags to the start tags that implicitly close them. Any block closes a paragraph.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}

# Tags, ARIA roles and class or id words that identify the boilerplate around an article.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies copyright disclaimer disqus foot footer gdpr login masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo recommended related replies reply share sharing sidebar signup social "
    "sponsor sponsored subscribe teaser toolbar topbar".split()
)
# A class that starts with one of these words describes the element's context or topic, not the element itself.
QUALIFIERS = frozenset("category has no tag with without".split())

# Unclosed markup extends to the end of the page, as in a browser, so no input is scanned twice.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*+>|\Z)
      | <[!?][^>]*+>?
      | <(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Truncates character references: eight digits already exceed the Unicode range, and int() rejects thousands of digits.
LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class BlockContext(NamedTuple):
    """Context that a text fragment inherits from its ancestor elements.

    ``furniture`` is the boilerplate nesting depth, and ``box`` identifies the innermost ``CONTAINER_TAGS`` ancestor.
    """

    furniture: int = 0
    article: bool = False
    header: bool = False
    heading: bool = False
    link: bool = False
    box: int | None = None


class Block(NamedTuple):
    text: str
    link_chars: int
    place: BlockContext


def parse_blocks(page: str) -> list[Block]:
    """Return non-empty blocks in document order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    position = 0
    for markup in MARKUP.finditer(page):
        parser.text(page[position : markup.start()])
        position = markup.end()
        if markup["end"]:
            parser.close(markup["name"].lower())
        elif markup["name"]:
            parser.open(markup["name"].lower(), markup["attributes"])
    parser.text(page[position:])
    parser.end_block()
    return parser.blocks


class _BlockParser:
    """Tracks the stack of open elements and buffers the text of the current block."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._stack = [("", BlockContext())]
        self._open = Counter()
        self._box_numbers = count()
        self._pieces: list[tuple[str, BlockContext]] = []

    def text(self, raw: str) -> None:
        if raw:
            decoded = (
                html.unescape(LONG_REFERENCE.sub(r"&#\1", raw)) if "&" in raw else raw
            )
            self._pieces.append((decoded, self._stack[-1][1]))

    def open(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.text(" ")
        elif tag not in INLINE_TAGS:
            self.close("p")
            if tag in IMPLICITLY_CLOSED_BY.get(self._stack[-1][0], ()):
                self.close(self._stack[-1][0])
        if tag not in VOID_TAGS and not (attributes.endswith("/") and tag != "a"):
            context = _derive_child_context(self._stack[-1][1], tag, attributes)
            self._stack.append(
                (
                    tag,
                    (
                        context._replace(box=next(self._box_numbers))
                        if tag in CONTAINER_TAGS
                        else context
                    ),
                )
            )
            self._open[tag] += 1

    def close(self, tag: str) -> None:
        if tag not in INLINE_TAGS:
            self.end_block()
        closed_tag = None
        while self._open[tag] and closed_tag != tag:
            closed_tag, _ = self._stack.pop()
            self._open[closed_tag] -= 1

    def end_block(self) -> None:
        """Flush the buffered text as a block, dropping inline boilerplate such as hidden words."""
        min_depth = min(
            (context.furniture for text, context in self._pieces if text.strip()),
            default=0,
        )
        fragments, self._pieces = [
            (text, context)
            for text, context in self._pieces
            if context.furniture <= min_depth
        ], []
        if words := "".join(text for text, _ in fragments).split():
            link_chars = sum(
                len(" ".join(text.split()))
                for text, context in fragments
                if context.link
            )
            self.blocks.append(
                Block(
                    " ".join(words),
                    link_chars,
                    next(context for text, context in fragments if text.strip()),
                )
            )


def _derive_child_context(
    parent: BlockContext, tag: str, attributes: str
) -> BlockContext:
    attr_map = {
        key.lower(): "".join(value) for key, *value in ATTRIBUTE.findall(attributes)
    }
    role = attr_map.get("role", "").lower()
    if "hidden" in attr_map or HIDDEN_STYLE.search(attr_map.get("style", "")):
        return parent._replace(furniture=parent.furniture + 1)
    if tag == "main" or role == "main" or attr_map.get("itemprop") == "articleBody":
        return BlockContext(article=True)
    words = (
        set()
        if tag in ("html", "body")
        else _extract_class_id_words(
            f"{attr_map.get('class', '')} {attr_map.get('id', '')}"
        )
    )
    is_boilerplate = (
        tag in BOILERPLATE_TAGS
        or role in BOILERPLATE_ROLES
        or not BOILERPLATE_WORDS.isdisjoint(words)
    )
    return BlockContext(
        furniture=parent.furniture
        + (is_boilerplate or (tag == "header" and not parent.article)),
        article=parent.article or tag == "article",
        header=tag != "article"
        and (parent.header or tag == "header" or "header" in words),
        heading=parent.heading or tag in ("h1", "h2", "h3", "h4", "h5", "h6"),
        link=parent.link or (tag == "a" and "href" in attr_map),
        box=parent.box,
    )


def _extract_class_id_words(names: str) -> set[str]:
    """Split class names and ids into lowercase words, skipping names whose first word is in ``QUALIFIERS``."""
    tokenized_names = (
        [word.lower() for word in NAME_WORD.findall(name)] for name in names.split()
    )
    return {
        word
        for words in tokenized_names
        for word in words
        if words[0] not in QUALIFIERS
    }
