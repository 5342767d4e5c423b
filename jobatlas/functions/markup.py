"""Extract text nodes from HTML bytes using regular expressions instead of a DOM."""

from __future__ import annotations

import html.entities
from collections.abc import Callable
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobatlas.functions.arrays import let
from jobatlas.functions.constants import collection_literal

# Repeated groups are possessive, so the JVM matches them iteratively and long pages cannot
# cause a stack overflow.
_QUOTED = r"""(?:"[^"]*+"|'[^']*+')"""
_TAG_END = rf"""(?:[^>"']+|{_QUOTED})*+>"""
_TAG = rf"</?[a-z]{_TAG_END}"
_COMMENT = r"<!--.*?-->"
_DECLARATION = r"<(?:!(?!--)|\?)[^>]*+>"
# Matches a script or style element up to, but not including, its closing tag.
_HIDDEN = "|".join(
    rf"<{name}(?=[\s/>]){_TAG_END}(?:[^<]+|<(?!/{name}[\s/>]))*+"
    for name in ("script", "style")
)
_SKIPPED = rf"(?!<(?:script|style)[\s/>]){_TAG}|(?:{_HIDDEN})(?:{_TAG}|\z)"
_PLAIN = r"[^<]+|<(?!/?[a-z]|[!?])"

# Captures the next node verbatim. Detecting an unclosed tag or comment requires a scan to the end of the
# page, so at the first one the remainder is captured as a single final node, which ``raw_nodes`` splits.
_TEXT = rf"(?:{_PLAIN}|(?!{_TAG}|{_COMMENT}|{_DECLARATION})<.*+)++"
_NEXT_NODE = rf"(?is)(?:\s*+(?:{_SKIPPED}))*+({_COMMENT}|{_DECLARATION}|{_TEXT}|.*+)"
_CONTAINS_MORE_NODES = (
    rf"(?is)\A(?:{_HIDDEN}|(?!{_COMMENT}|{_DECLARATION})(?:{_PLAIN})*+<[^>]*+>)"
)

# These match through the '<' of the first unclosed comment or tag in that remainder, and of each later one that
# must also be unclosed: any comment after an unclosed comment, and any tag opened outside an unclosed tag's quotes.
_UNCLOSED_COMMENTS = rf"(?is)(?:\A(?:{_PLAIN})*+|(?!\A)\G.*?)<(?=!--)"
_TO_NEXT_TAG = rf"""(?:[^<"']+|{_QUOTED}|<(?!/?[a-z]))*+"""
_UNCLOSED_TAGS = (
    rf"(?is)(?:\A(?>{_HIDDEN}|(?:{_PLAIN})*+)|(?!\A)\G{_TO_NEXT_TAG})<(?=/?[a-z])"
)
# Comments need one pass. Tags need three, one per quoting state: unquoted, single-quoted and double-quoted.
_REPAIR_PASSES = 4

_IS_COMMENT_OR_DECLARATION = rf"(?s)\A(?:{_COMMENT}|{_DECLARATION})"
_COMMENT_OR_DECLARATION_CONTENT = r"(?is)\A(?:<!--(.*)-->|<[!?](?:doctype )?(.*)>)\z"

# The few entity names that HTML5 also accepts without a semicolon, longest first.
_LEGACY_ENTITY_NAMES = "|".join(
    sorted(
        (name for name in html.entities.html5 if not name.endswith(";")),
        key=len,
        reverse=True,
    )
)
_ENTITY_OR_PLAIN = r"[^&]+|&#[0-9]++;?|&#[xX][0-9a-fA-F]++;?|&[a-zA-Z0-9]*+;?"


def detect_charset(body: Column) -> Column:
    """Return 'UTF-8' if the bytes are valid UTF-8, otherwise 'ISO-8859-1'. Declared charsets are often wrong."""
    return F.when(F.is_valid_utf8(body.cast("string")), "UTF-8").otherwise("ISO-8859-1")


def page_text(body: Column) -> Column:
    """Decode page bytes using the same rule as ``detect_charset``, stripping any UTF-8 byte-order mark."""
    text = body.cast("string")
    return (
        F.when(~F.is_valid_utf8(text), F.decode(body, "ISO-8859-1"))
        .when(text.startswith("\ufeff"), F.substr(text, F.lit(2)))
        .otherwise(text)
    )


def raw_nodes(text: Column) -> Column:
    """Extract comments, declarations and text nodes verbatim, excluding scripts and styles.

    Runs in time linear in the page size, even with thousands of unclosed tags or comments: each is
    escaped by inserting a space after its '<', which is removed again after tokenization.
    """

    def tokenize(fragment: Column) -> Column:
        return F.regexp_extract_all(fragment, F.lit(_NEXT_NODE), 1)

    def expand_remainder(
        nodes: Column, split_func: Callable[[Column], Column]
    ) -> Column:
        # The final match is the empty string at the end of the page.
        remainder = F.try_element_at(nodes, F.lit(-2))
        expanded_nodes = F.concat(
            F.slice(nodes, 1, F.size(nodes) - 2), split_func(remainder)
        )
        return F.when(remainder.rlike(_CONTAINS_MORE_NODES), expanded_nodes).otherwise(
            nodes
        )

    def escape_and_tokenize(remainder: Column) -> Column:
        unclosed_regex = F.when(
            remainder.rlike(_UNCLOSED_COMMENTS), _UNCLOSED_COMMENTS
        ).otherwise(_UNCLOSED_TAGS)
        return tokenize(F.regexp_replace(remainder, unclosed_regex, F.lit("$0 ")))

    def run_repair_passes(remainder: Column) -> Column:
        padded_nodes = F.array(
            F.replace(remainder, F.lit("< "), F.lit("<  ")), F.lit("")
        )
        passes = F.array_repeat(F.lit(0), _REPAIR_PASSES)
        nodes = F.aggregate(
            passes,
            padded_nodes,
            lambda acc, _: expand_remainder(acc, escape_and_tokenize),
        )
        return F.transform(nodes, lambda node: F.replace(node, F.lit("< "), F.lit("<")))

    return let(tokenize(text), lambda nodes: expand_remainder(nodes, run_repair_passes))


def node_text(raw_node: Column) -> Column:
    """Return a raw node's content: the body of a comment or declaration, or text with entities decoded."""
    return (
        F.when(
            raw_node.startswith("<") & raw_node.rlike(_IS_COMMENT_OR_DECLARATION),
            F.regexp_replace(raw_node, _COMMENT_OR_DECLARATION_CONTENT, "$1$2"),
        )
        .when(raw_node.contains("&"), decode_entities(raw_node))
        .otherwise(raw_node)
    )


def non_blank_nodes(text: Column) -> Column:
    """Return the ``raw_nodes`` whose text is not blank."""

    def is_non_blank(node: Column) -> Column:
        # Fast path: nearly all nodes start with a letter, so the check short-circuits before decoding.
        return (F.ascii(node) >= ord("A")) | node_text(node).rlike(r"\S")

    return F.filter(raw_nodes(text), is_non_blank)


def text_nodes(text: Column) -> Column:
    """Return the text of each non-blank node in document order."""
    return F.transform(non_blank_nodes(text), node_text)


def join_node_text(nodes: Column) -> Column:
    """Join the text of the given ``raw_nodes`` with newlines so that no word spans two nodes."""
    return F.array_join(F.transform(nodes, node_text), "\n")


def decode_entities(text: Column) -> Column:
    """Decode all named and numeric HTML5 entities in a single, non-recursive pass."""

    def decode_token(token: Column) -> Column:
        return (
            F.when(~token.startswith("&"), token)
            .when(token.startswith("&#"), _decode_numeric_entity(token))
            .otherwise(_decode_named_entity(token))
        )

    tokens = F.regexp_extract_all(text, F.lit(_ENTITY_OR_PLAIN), 0)
    return F.array_join(F.transform(tokens, decode_token), "")


def entity_pattern(characters: str) -> str:
    """Build a regex for entities that may decode to one of ``characters`` or run into the next word.

    The pattern excludes the leading '&'.
    """
    target_chars = set(characters.lower())
    names = [
        name
        for name, value in html.entities.html5.items()
        if target_chars & set(value.lower())
    ]
    return (
        "(?:"
        + "|".join(
            ["#", f"(?=[a-zA-Z0-9]{{3}})(?:{_LEGACY_ENTITY_NAMES})(?!;)", *names]
        )
        + ")"
    )


def _decode_numeric_entity(entity: Column) -> Column:
    # Eight significant digits exceed the Unicode range in both decimal and hex, so further digits can be ignored.
    digits = F.regexp_extract(entity, r"&#[xX]?0*([0-9a-fA-F]{1,8})", 1)
    code_point = (
        F.when(entity.rlike("[xX]"), F.conv(digits, 16, 10))
        .otherwise(digits)
        .cast("bigint")
    )
    # HTML5 interprets the values 128 to 159 as Windows-1252.
    cp1252_chars = html.unescape("".join(f"&#{number};" for number in range(128, 160)))
    return (
        F.when(
            ~code_point.between(1, 0x10FFFF) | code_point.between(0xD800, 0xDFFF),
            "\ufffd",
        )
        .when(
            code_point.between(128, 159),
            F.substr(F.lit(cp1252_chars), code_point - 127, F.lit(1)),
        )
        .otherwise(F.format_string("%c", code_point.cast("int")))
    )


def _decode_named_entity(entity: Column) -> Column:
    entity_table = collection_literal(
        _build_entity_table(), "map<string, map<string, string>>"
    )

    def look_up(name: Column) -> Column:
        return entity_table[F.left(name, F.lit(2))][name]

    prefix = F.regexp_extract(entity, rf"\A&(?:{_LEGACY_ENTITY_NAMES})", 0)
    return F.coalesce(
        look_up(entity),
        F.concat(look_up(prefix), F.substr(entity, F.length(prefix) + 1)),
        entity,
    )


@cache
def _build_entity_table() -> dict[str, dict[str, str]]:
    """Build the HTML5 entity lookup table, grouped by first letter because Spark map lookups are linear scans."""
    groups: dict[str, dict[str, str]] = {}
    for name, characters in html.entities.html5.items():
        groups.setdefault(f"&{name[0]}", {})[f"&{name}"] = characters
    return groups
