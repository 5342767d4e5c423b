"""Tests for decoding, text extraction and keyword classification on synthetic pages, some deliberately malformed."""

import html
import html.entities
import random
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from jobatlas.functions import markup
from jobatlas.functions.degrees import (
    STANDARD_KEYWORDS,
    EXTENDED_KEYWORDS,
    Keywords,
    degree_label,
)
from jobatlas.operators import pages
from tests import brute_force
from tests.builders import at, fetch, table
from tests.hostile import MARKUP

DEGREE_LABEL_CASES = {
    "<p>Ph.D. required</p>": "phd",
    "<p>M.S. in CS</p>": "ms",
    "<li>MS</li><li>PhD</li>": "ms/phd",
    "<p>BS/MS</p>": "ms",
    "<p>B.S. or PhD</p>": "phd",
    "<p>Bachelors</p>": "undergrad",
    "<p>Master's degree</p>": "undergrad",
    "<p>Bachelor's, MSc, PhDs, Ph. D., degrees</p>": "unknown",
    "<p>MS Office</p>": "ms",
    "<p>Jackson, MS</p>": "ms",
    "<p>No degree needed</p>": "undergrad",
    '<script>var t="</p> PhD";</script><style>.ms{}</style>': "unknown",
    "<!-- PhD -->": "phd",
    "<!-- <script> --><p>MS</p>": "ms",
    '<a title="a > PhD" href="/ms">x</a>': "unknown",
    "<p>Ph<b>D</b></p>": "unknown",
    "<p>syste<b>ms</b></p>": "ms",
    "<p>éms ms_sql 𝐀ms ms𝐀 ms2</p>": "unknown",
    "<p>🚀ms</p>": "ms",
    "<p>BS&nbsp;or&nbsp;MS</p>": "ms",
    "<p>a&nbspMS</p>": "ms",
    "<p>1 < 2 PhD</p>": "phd",
    "<title>PhD</title>": "phd",
    "": "unknown",
    "<p>Ph&#46;D</p>": "phd",
    "<p>Ph&period;D</p>": "phd",
    "<p>&eacute;ms</p>": "unknown",
    "<!-- &#x4D;S -->": "unknown",
    "<p>&amp;#x4D;S</p>": "unknown",
    "<p>mſ</p>": "unknown",
}

TEXT_NODE_CASES = {
    "<!DOCTYPE html><p> a </p>\n<p> a </p>": ["html", " a ", " a "],
    "<?xml v?><![CDATA[x]]><!doctype  y>": ["xml v?", "[CDATA[x]]", " y"],
    "a<!-- &amp; <b> -->b<!---->": ["a", " &amp; <b> ", "b"],
    "a<SCRIPT x='>'>1<2</p></Script >b<style>c": ["a", "b"],
    "<scripted>a</scripted>": ["a"],
    "a < b <1> </ c &D; &": ["a < b <1> </ c &D; &"],
    'a<p class="cut': ['a<p class="cut'],
    "a<!-- cut &amp; <b>c": ["a<!-- cut & ", "c"],
    "&lt;b&gt;&amp;amp;": ["<b>&amp;"],
    "<p>&#32;</p><p>&nbsp;</p><p>\x1f</p>": ["\xa0", "\x1f"],
}


def make_posting_pages_df(spark, bodies):
    return table(
        spark, "posting_pages", [fetch(i, i, body) for i, body in enumerate(bodies)]
    )


def labels(spark, bodies, keywords=STANDARD_KEYWORDS):
    labelled = sorted(
        pages.classify_pages(make_posting_pages_df(spark, bodies), keywords).collect()
    )
    return [row.degree_classification for row in labelled]


def apply(spark, function, texts):
    df = table(spark, "text string", [{"text": text} for text in texts])
    return [row[0] for row in df.select(function(F.col("text"))).collect()]


def test_degree_labels(spark):
    assert (
        dict(zip(DEGREE_LABEL_CASES, labels(spark, DEGREE_LABEL_CASES)))
        == DEGREE_LABEL_CASES
    )


def test_text_nodes(spark):
    assert (
        dict(zip(TEXT_NODE_CASES, apply(spark, markup.text_nodes, TEXT_NODE_CASES)))
        == TEXT_NODE_CASES
    )


def test_extended_and_custom_keywords(spark):
    assert labels(
        spark, ["Master's degree", "BSc", "MSc, doctoral"], EXTENDED_KEYWORDS
    ) == ["ms", "undergrad", "ms/phd"]
    custom_keywords = Keywords(
        phd=("dr. rer. nat", "^x"), ms=(), undergrad=("licenciée", "r&d")
    )
    bodies = [
        "Dr. rer. nat.",
        "drx rerx nat",
        "^x",
        "MS",
        "licenci&eacute;e",
        "R&amp;D",
    ]
    assert labels(spark, bodies, custom_keywords) == [
        "phd",
        "unknown",
        "phd",
        "unknown",
        "undergrad",
        "undergrad",
    ]
    with pytest.raises(ValueError):
        Keywords(ms=(" ",))


def test_decoding(spark):
    bom = b"\xef\xbb\xbf"
    bodies = [
        "é🚀".encode(),
        "é".encode("latin-1"),
        bom * 2,
        bom + b"\x80",
        b"\xed\xa0\x80",
        b"",
        None,
    ]
    assert sorted(
        map(tuple, pages.decode_pages(make_posting_pages_df(spark, bodies)).collect())
    ) == [
        (0, "UTF-8", "é🚀", 6, 2),
        (1, "ISO-8859-1", "é", 1, 1),
        (2, "UTF-8", "\ufeff", 6, 1),
        (3, "ISO-8859-1", "ï»¿\x80", 4, 4),
        (4, "ISO-8859-1", "í\xa0\x80", 3, 3),
        (5, "UTF-8", "", 0, 0),
    ]


def test_entity_decoding_matches_standard_library(spark):
    code_points = [
        0,
        9,
        13,
        65,
        *range(128, 170),
        0xD800,
        0xFEFF,
        0x1F680,
        0x110000,
        10**30,
    ]
    texts = [f"a&{name}b" for name in html.entities.html5]
    texts += [
        f"&#{n};&#x{n:x};&#X000000000{n:X} &#000000000{n}z" for n in code_points
    ] + ["&notit; &ampx &#; &#xz &&amp;"]
    assert apply(spark, markup.decode_entities, texts) == list(
        map(html.unescape, texts)
    )


def test_long_pages_are_not_truncated(spark):
    fillers = [
        "<br>" * 200_000,
        "a < b " * 150_000,
        f"<script>{'<i>' * 200_000}</script>",
        f"<a {'b="c" ' * 100_000}>",
    ]
    fillers += ["i<n " * 200_000, "<!-- " * 200_000]
    assert labels(spark, [f"{filler} PhD" for filler in fillers]) == ["phd"] * 6


def test_unclosed_markup_takes_linear_time(spark):
    n = 90_000
    expected = {
        "<!-- <b>x" * n + " PhD": ["<!-- ", *["x<!-- "] * (n - 1), "x PhD"],
        '<a "x>" ' * n + "PhD": ['<a "x>" ' * n + "PhD"],
        "<a '>' <!-- " * n + "PhD": ["<a '>' <!-- " * n + "PhD"],
        "<script>" + '</script "x>" ' * n + '"</script>PhD': ["PhD"],
    }
    start_time = time.perf_counter()
    assert apply(spark, markup.text_nodes, expected) == list(expected.values())
    assert labels(spark, expected) == ["phd"] * 4
    # A quadratic-time parser would take over ten minutes on each of these inputs.
    assert time.perf_counter() - start_time < 60


def test_raw_nodes_match_brute_force_on_malformed_pages(spark):
    rng = random.Random(0)
    tokens = [*"<>\"' x", "<a", "<a ", "</a", "< ", "<!--", "-->", "<!", "<?"]
    tokens += ["<script>", "</script ", "<style ", "</style>"]
    texts = [
        "".join(rng.choices(rng.sample(tokens, 9), k=rng.randrange(40)))
        for _ in range(20_000)
    ]
    actual = [
        list(filter(str.strip, nodes))
        for nodes in apply(spark, markup.raw_nodes, texts)
    ]
    assert actual == list(map(brute_force.raw_nodes, texts))


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(MARKUP), max_size=8).map("".join),
        min_size=100,
        max_size=150,
    )
)
def test_prefilter_does_not_change_labels(spark, bodies):
    def classify_from_all_nodes(text):
        return degree_label(F.array_join(markup.text_nodes(text), "\n"))

    assert labels(spark, bodies) == apply(spark, classify_from_all_nodes, bodies)


def test_late_arriving_fetches_are_ordered_by_fetch_time(spark, hot_keys):
    rows = [
        fetch(1, "a", "MS"),
        fetch(2, "a", None),
        fetch(4, "a", "MS"),
        fetch(9, "a", "PhD", fetched_at=at(3)),
    ]
    changes = pages.detect_label_changes(
        table(spark, "posting_pages", [*rows, *rows, fetch(5, "b", "BS")])
    )
    assert {(row.previous_fetch_id, row.fetch_id) for row in changes.collect()} == {
        (1, 9),
        (9, 4),
    }
