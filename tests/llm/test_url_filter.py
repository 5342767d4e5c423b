"""URL filtering with rules and character n-gram models. All hosts here are synthetic."""

import math
import random
from collections import Counter, defaultdict
from statistics import mean

import pytest

from jobatlas.llm import queries, url_filter
from jobatlas.llm.url_filter import ALLOW, BLOCK, UrlModel, UrlRule, classify_urls
from tests.builders import table
from tests.compare import load, explain_plan
from tests.llm.corpus import with_conflicting_columns

URL_RULE_CASES = {
    "https://A.Example.COM/en/x?q=/#f": (
        "a.example.com",
        "/en/x",
        "example.com/en/",
        BLOCK,
    ),
    "https://m.www.example.com/en/": (
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        ALLOW,
    ),
    "https://myexample.com/en/": ("myexample.com", "/en/", "com/", ALLOW),
    "https://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
    "https://example.com?/en/": ("example.com", "", None, ALLOW),
    "https://example.com:80/en/": ("example.com:80", "/en/", None, ALLOW),
    "x://net/es/\nhttp://com/": ("net", "/es/\nhttp://com/", "net/es/", BLOCK),
    "http://É🚀.net/fr": ("É🚀.net", "/fr", None, ALLOW),
    "http://a.org/bc": ("a.org", "/bc", "a.org/", BLOCK),
    "http://long.example/?" + "é" * 200_000: ("long.example", "/", None, ALLOW),
    "example.net/fr/": ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    None: ("", "", None, ALLOW),
}
TIED_RULES = (
    UrlRule(ALLOW, "org", "/bc"),
    UrlRule(ALLOW, "a.org"),
    UrlRule(BLOCK, "a.org"),
)


def make_urls_df(spark, labelled_urls):
    return with_conflicting_columns(
        table(
            spark,
            "url string, rejected boolean",
            [{"url": u, "rejected": r} for u, r in labelled_urls],
        )
    )


def made_up(count, seed):
    rng = random.Random(seed)
    host_parts = [
        "news daily city library science museum".split(),
        "win4u xx777 cash bonus jackpot 4free".split(),
    ]
    return [
        (
            f"http://{''.join(rng.sample(host_parts[rejected], 3))}.example/{rng.randrange(10_000)}",
            rejected,
        )
        for rejected in rng.choices([False, True], [4, 1], k=count)
    ]


def log_likelihood(url, train_urls, order):
    def get_transitions(text):
        padded = url_filter.START * order + text + url_filter.END
        return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]

    transition_counts = defaultdict(Counter)
    for context, character in (
        transition for text in train_urls for transition in get_transitions(text)
    ):
        for start in range(order + 1):
            transition_counts[context[start:]][character] += 1
    log_probs = []
    for context, character in get_transitions(url):
        prob = url_filter.UNSEEN_CHAR_PROBABILITY
        for counts in filter(
            None, (transition_counts[context[start:]] for start in range(order, -1, -1))
        ):
            prob = (counts[character] + len(counts) * prob) / (
                counts.total() + len(counts)
            )
        log_probs.append(math.log(prob))
    return mean(log_probs)


def test_sample_pages(spark, large_dir):
    verdicts = queries.url_verdicts(spark, large_dir)
    plan = explain_plan(verdicts)
    rows = verdicts.collect()
    assert "Python" not in plan and "html" not in plan
    assert sorted(row.page_id for row in rows) == sorted(
        row["page_id"] for row in load(large_dir, "pages")
    )
    unmatched_rows = [row for row in rows if row.rule is None]
    assert {row.verdict for row in unmatched_rows if "adult" in row.host} == {BLOCK}
    assert (
        mean(row.verdict == ALLOW for row in unmatched_rows if "adult" not in row.host)
        > 0.98
    )


def test_rules_on_edge_cases_with_untrained_model(spark):
    model = UrlModel(make_urls_df(spark, []))
    rules = queries.URL_RULES + TIED_RULES
    rows = classify_urls(
        make_urls_df(spark, [(url, None) for url in URL_RULE_CASES] * 2), rules, model
    ).collect()
    assert len(rows) == 2 * len(URL_RULE_CASES) and {row["a.b"] for row in rows} == {
        "extra"
    }
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == URL_RULE_CASES
    assert classify_urls(make_urls_df(spark, []), [], model).isEmpty()


def test_scores_match_reference_markov_model(spark):
    train_rows = made_up(40, 1)
    test_urls = [url for url, _ in made_up(5, 2)] + ["", "🚀?"]
    model = UrlModel(
        make_urls_df(spark, [*train_rows, *train_rows, (None, True), ("x", None)]),
        order=3,
        holdout_one_in=10**9,
    )
    accepted, rejected = (
        [url for url, label in train_rows if label == target]
        for target in (False, True)
    )
    expected = {
        url: log_likelihood(url, rejected, 3) - log_likelihood(url, accepted, 3)
        for url in test_urls
    }
    scores = model.scores(make_urls_df(spark, [(url, None) for url in test_urls]))
    assert dict(scores.collect()) == pytest.approx(expected, abs=1e-6)


def test_cutoff_increases_to_limit_false_positives(spark, hot_keys):
    def make_dataset(seed):
        hard_negatives = [
            (url.replace(".example", "s.example"), False)
            for url, rejected in made_up(500, -seed)
            if rejected
        ]
        return made_up(2000, seed) + hard_negatives

    model = UrlModel(make_urls_df(spark, make_dataset(1)), max_false_blocks=0.01)
    rows = classify_urls(make_urls_df(spark, make_dataset(2)), [], model).collect()
    assert mean(row.verdict == BLOCK for row in rows if not row.rejected) < 0.03
    assert mean(row.verdict == BLOCK for row in rows if row.rejected) > 0.95


def test_selects_lowest_cutoff_within_false_positive_limit(spark):
    scores = table(
        spark,
        "score double",
        [{"score": score} for score in [-1.0] * 96 + [0.205, 0.205, 0.5, 3.0]],
    )
    cutoffs = [
        url_filter.find_lowest_cutoff(scores, max_rate)
        for max_rate in (0, 0.01, 0.03, 0.04)
    ]
    assert cutoffs == pytest.approx([3.0, 0.5, 0.21, 0.0])
