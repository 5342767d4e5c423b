"""Test main text extraction and boilerplate removal. All pages are synthetic, and some are intentionally malformed."""

import html
import re
import time

import pytest

from jobatlas.llm import queries
from jobatlas.llm.html_blocks import parse_blocks
from jobatlas.llm.main_text import (
    BAD,
    GOOD,
    NEAR_GOOD,
    SHORT,
    select_content_blocks,
    propagate_labels,
    with_main_text,
)
from tests.builders import table
from tests.compare import load, explain_plan
from tests.llm.corpus import with_conflicting_columns

SENTENCE = "The river rose in the night, and by morning it was at the door of the old mill that stands by the ford."
PROSE = f"{SENTENCE} {SENTENCE} End."
OTHER_PROSE = PROSE.replace("river", "tide")
KEYWORDS = "cheap flights hotels rentals insurance cruises tickets deals coupons discounts bargains offers"
MENU = '<ul><li><a href="/">Home</a><li><a href="/news">News</a></ul>'
TEASER = '<div class="more"><article><h3><a href="/x">Next</a></h3></article></div>'

PAGES = {
    "short between good": (
        f"{MENU}<p>{PROSE}<p>Yes.<p>{OTHER_PROSE}{MENU}",
        f"{PROSE} Yes. {OTHER_PROSE}",
    ),
    "short beside bad": (f"{MENU}<p>Log in<p>{PROSE}<p>© Mill Ltd{MENU}", PROSE),
    "heading before good": (
        f"{MENU}<h2>Flood</h2><p>{PROSE}</p>{MENU}<h2>More</h2>{MENU}",
        f"Flood {PROSE}",
    ),
    "short in a box with good": (
        f"<div>Log in</div><div><p>Hi.<p>{PROSE}<p>Bye.</div><p>© Mill",
        f"Hi. {PROSE} Bye.",
    ),
    "no stop words": (f"<div>{KEYWORDS}</div><div>{PROSE}</div>", PROSE),
    "mostly links": (
        f'<p>{PROSE}</p><p><a href="/x">{OTHER_PROSE}</a> here</p>',
        PROSE,
    ),
    "furniture that reads well": (
        f'<header>{OTHER_PROSE}</header><div class="cookieNotice">{OTHER_PROSE}</div><p>{PROSE}</p><aside>{OTHER_PROSE}</aside>'
        f"<div id=comments><article>{OTHER_PROSE}</article></div><form><p>{OTHER_PROSE}</form><div role=contentinfo>{OTHER_PROSE}",
        PROSE,
    ),
    "outside the article": (
        f"<p>{OTHER_PROSE}</p><article><h1>Hi</h1><p>{KEYWORDS}</article><p>{OTHER_PROSE}<p>{KEYWORDS}",
        f"{OTHER_PROSE} Hi {KEYWORDS} {OTHER_PROSE}",
    ),
    "a story beside a teaser": (
        f"<div><h1>Flood</h1><p>{PROSE}<p>{OTHER_PROSE}</div>{TEASER}",
        f"Flood {PROSE} {OTHER_PROSE}",
    ),
    "middling prose beside a small article": (
        f"<div><p>{SENTENCE}<p>{SENTENCE}</div>{MENU}<main>Next: {SENTENCE}</main>",
        f"{SENTENCE} {SENTENCE} Next: {SENTENCE}",
    ),
    "a wrapped story beside a teaser": (
        f'<div class="content-sidebar"><article><h1>Hi</h1>{PROSE}</article></div>{TEASER}',
        f"Hi {PROSE}",
    ),
    "stray lines around the article": (
        f"<div><p>Log in</p><article>{PROSE}</article><p>© Mill</div>",
        PROSE,
    ),
    "inside the article": (
        f'<main><header><h1><a href="/">Hi</a></h1>By Kim</header><p>{PROSE}<p class="ad">Buy<p>Bye{MENU}</main>',
        f"Hi {PROSE} Bye",
    ),
    "qualified classes": (
        f'<body class="sidebar"><div class="has-sidebar tag-social shadow">{PROSE}',
        PROSE,
    ),
    "a misleading wrapper": (
        f'<div class="content-sidebar"><article><h1>Hi</h1>{PROSE}<aside>{OTHER_PROSE}</aside></article>{OTHER_PROSE}</div>',
        f"Hi {PROSE}",
    ),
    "an empty article": (
        f'<div class="ad">{OTHER_PROSE}</div><article><h1></h1></article><div id="header">{OTHER_PROSE}',
        "",
    ),
    "a form around everything": (f"<form><main>{PROSE}</main></form>", PROSE),
    "hidden": (
        '<article>a <span hidden>x</span>b<p style="display: none">y</p></article>',
        "a b",
    ),
    "inline and breaks": (
        "<article><p>un<b>bro</b>ken<br>line \n\t&nbsp;end <p><b>next</article>",
        "unbroken line end next",
    ),
    "references": (
        "<article>&lt;b&gt; &amp;amp; &#x1F680;&#0000000065; &copy R&D 1 < 2",
        "<b> &amp; 🚀A © R&D 1 < 2",
    ),
    "raw text": (
        '<title>t</title><article>a<SCRIPT>"</article>"</script ><style>p{}</style><!-- <p>c -->b',
        "ab",
    ),
    "quoted brackets": (
        "<article><p title='a > b' x=it's>text</p><p class=\"cut",
        "text",
    ),
    "nothing good": (MENU, ""),
}


def extract_main_text(page):
    return " ".join(block.text for block in select_content_blocks(parse_blocks(page)))


@pytest.mark.parametrize("page, expected", PAGES.values(), ids=PAGES)
def test_extracts_main_text(page, expected):
    assert extract_main_text(page) == expected


def test_labels_propagate_across_ambiguous_blocks():
    labels = [
        SHORT,
        BAD,
        NEAR_GOOD,
        BAD,
        SHORT,
        NEAR_GOOD,
        SHORT,
        GOOD,
        SHORT,
        SHORT,
        GOOD,
        SHORT,
    ]
    assert propagate_labels(labels, edge=BAD) == [BAD] * 5 + [GOOD] * 6 + [BAD]


@pytest.mark.parametrize(
    "filler",
    [
        "<!-- <b>x",
        '<a "x>" ',
        '<a b="',
        "<div>",
        "</i>",
        "<",
        "&#1",
        "9",
        "<script ",
        "<p>a",
    ],
)
def test_parses_malformed_html_in_linear_time(filler):
    start_time = time.process_time()
    assert extract_main_text(
        f"<article>start &#{filler * (300_000 // len(filler))}"
    ).startswith("start")
    assert time.process_time() - start_time < 10


def test_extracts_exact_article_text_from_sample_pages(spark, dirty_dir):
    def extract_article_text(page):
        inner_html = re.search("(?s)<article>(.*)</article>", page)[1] if page else ""
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = {
        row["page_id"]: (row["url"], extract_article_text(row["html"]))
        for row in load(dirty_dir, "pages")
    }
    rows = queries.page_main_text(spark, dirty_dir).collect()
    assert {row.page_id: (row.url, row.text) for row in rows} == expected
    assert all(row.n_chars == len(row.text) for row in rows)


def test_handles_edge_case_pages_and_empty_input(spark):
    bodies = [
        None,
        "",
        "\ufeff<article>🚀",
        "\ufeff<article>🚀",
        f"<p>{PROSE}</p>" * 5000,
    ]
    pages_df = with_conflicting_columns(
        table(
            spark,
            "page_id bigint, html string, text string",
            [{"html": body} for body in bodies],
        )
    )
    extracted_df = with_main_text(pages_df, separator="\n")
    assert "Exchange" not in explain_plan(extracted_df)
    assert extracted_df.select("text", "n_chars", "row").collect() == [
        (text, len(text), "extra")
        for text in ["", "", "🚀", "🚀", "\n".join([PROSE] * 5000)]
    ]
    assert with_main_text(pages_df.limit(0)).isEmpty()
