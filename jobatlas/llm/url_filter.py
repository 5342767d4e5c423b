"""Allow or block URLs using a list of rules, falling back to a character n-gram model when no rule matches.

Two character-level Markov models are trained, one on accepted and one on rejected URLs. Witten-Bell smoothing
interpolates all orders, so rarely observed long contexts get little weight. A URL's score is the
log-likelihood ratio per character, and the cutoff is calibrated on held-out accepted URLs.

Only built-in Spark expressions are used. The models are count tables aggregated over all training examples.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobatlas.functions.constants import collection_literal
from jobatlas.functions.text import ascii_lower
from jobatlas.llm.expressions import extract_matches, text_or_empty
from jobatlas.llm.frames import expand_struct, pack_rows, unpack_rows
from jobatlas.operators import skew
from jobatlas.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
CLASSES = ("accepted", "rejected")

# Sentinel control characters that pad a URL so its start and end are modelled too.
START, END = "\x02", "\x03"

# Uniform base probability of a character when no counts are available.
UNSEEN_CHAR_PROBABILITY = 1 / 256

# Cutoff resolution in nats per character. Bounds the size of the histogram used to select the cutoff.
SCORE_STEP = 0.01

# Hostname keywords that indicate gambling, drug, adult, advertising and spam sites.
BLOCKED_HOST_WORDS = (
    "bet bets betting casino gambling lottery poker slots cialis pills viagra adult escort porn xxx "
    "ads adserver popunder phishing spam warez"
).split()


class UrlRule(NamedTuple):
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


class UrlModel:
    """Character-level Markov models of order up to ``order``, trained on ``examples`` (``url``, ``rejected``).

    URLs are deduplicated and labelled rejected if any of their rows is; rows with nulls are ignored. One URL in
    ``holdout_one_in`` is held out. ``cutoff`` is the lowest non-negative threshold whose holdout false positive
    rate is at most ``max_false_blocks``. If either class has no training examples, nothing is blocked.
    """

    def __init__(
        self,
        examples: DataFrame,
        order: int = 4,
        max_false_blocks: float = 0.01,
        holdout_one_in: int = 5,
    ):
        self.order = order
        labelled = materialize(
            examples.select("url", "rejected")
            .dropna()
            .groupBy("url")
            .agg(F.bool_or("rejected").alias("rejected"))
        )
        held_out = F.pmod(F.xxhash64("url"), F.lit(holdout_one_in)) == 0
        self._counts = materialize(self._count_grams(labelled.filter(~held_out)))
        self._contexts = materialize(_count_contexts(self._counts))
        unigram_stats = self._contexts.filter(F.col("context") == "").first()
        self.cutoff = float("inf")
        if unigram_stats and all(unigram_stats[f"{label}_total"] for label in CLASSES):
            self.cutoff = find_lowest_cutoff(
                self.scores(labelled.filter(held_out & ~F.col("rejected"))),
                max_false_blocks,
            )

    def scores(self, urls: DataFrame) -> DataFrame:
        """Score each distinct ``url``. A positive ``score`` means it is more likely under the rejected model."""
        indexed_urls = materialize(
            urls.select("url")
            .dropna()
            .distinct()
            .withColumn("id", F.monotonically_increasing_id())
        )
        ngrams = indexed_urls.select("id", F.explode(self._grams()).alias("gram"))
        log_ratios = materialize(self._log_ratios(ngrams.select("gram").distinct()))
        # Decimal sums are order-independent, so URLs right at the cutoff are classified deterministically.
        score = (
            F.avg(F.col("log_ratio").cast("decimal(11,7)"))
            .cast("double")
            .alias("score")
        )
        scored = (
            skew.salted_join(ngrams, log_ratios, ["gram"], ["id"])
            .groupBy("id")
            .agg(score)
        )
        return indexed_urls.join(scored, "id").select("url", "score")

    def _grams(self) -> Column:
        """Return the n-grams of ``url``: each character, including the end marker, with the preceding ``order`` characters."""
        padded = F.concat(
            F.lit(START * self.order), ascii_lower(text_or_empty("url")), F.lit(END)
        )
        return extract_matches(padded, f"(?s)(?=(.{{{self.order + 1}}})).", 1)

    def _endings(self) -> Column:
        """Return the suffixes of ``gram``, from shortest to longest."""
        return F.array(
            *(F.right("gram", F.lit(length + 1)) for length in range(self.order + 1))
        )

    def _count_grams(self, labelled: DataFrame) -> DataFrame:
        """Count each n-gram (``ending``) per class, deriving lower-order counts from the highest-order ones."""
        return (
            labelled.select("rejected", F.explode(self._grams()).alias("gram"))
            .groupBy("gram")
            .agg(
                F.count_if(~F.col("rejected")).alias("accepted"),
                F.count_if("rejected").alias("rejected"),
            )
            .withColumn("ending", F.explode(self._endings()))
            .groupBy("ending")
            .agg(*(F.sum(label).alias(label) for label in CLASSES))
        )

    def _log_ratios(self, ngrams: DataFrame) -> DataFrame:
        """Compute the rejected-to-accepted log-likelihood ratio of each n-gram's last character."""
        levels = materialize(ngrams).select(
            "gram", F.posexplode(self._endings()).alias("level", "ending")
        )
        levels = levels.withColumn("context", _ngram_context())
        joined = skew.salted_join(levels, self._counts, ["ending"], ["gram"], "left")
        joined = skew.salted_join(
            joined, self._contexts, ["context"], ["gram"], "left", counted_on=levels
        )
        count_cols = [*CLASSES, *self._contexts.columns[1:]]
        sorted_levels = F.sort_array(
            F.collect_list(F.struct("level", *count_cols))
        ).alias("levels")
        log_ratio = F.log(
            _witten_bell_probability("rejected") / _witten_bell_probability("accepted")
        ).alias("log_ratio")
        return (
            joined.fillna(0)
            .groupBy("gram")
            .agg(sorted_levels)
            .select("gram", log_ratio)
        )


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel
) -> DataFrame:
    """Add the ``host`` and ``path`` of ``url``, the matching ``rule``, the model's ``score`` and the ``verdict``.

    The longest matching rule takes precedence; ties prefer the longer host, then a block rule. If no rule
    matches, a URL scoring above the model's cutoff is blocked. A URL without ``://`` has an empty host and
    path, as does a null URL, which also has a null score and is allowed. The full URL is scored. All rows
    are preserved, including duplicates, and empty input gives empty output. Other columns are preserved
    unless an added column has the same name.
    """
    scores = materialize(model.scores(pages))
    packed = pack_rows(pages, "url", F.spark_partition_id().alias("part"))
    model_verdict = F.when(F.col("score") > model.cutoff, BLOCK).otherwise(ALLOW)
    classified = (
        skew.salted_join(packed, scores, ["url"], ["part"], "left", counted_on=pages)
        .select("row", "score", expand_struct(parse_host_and_path(F.col("url"))))
        .withColumn("best", _best_matching_rule(rules))
        .withColumns(
            {
                "rule": F.concat("best.host", "best.path"),
                "verdict": F.coalesce("best.verdict", model_verdict),
            }
        )
    )
    return unpack_rows(classified, "host", "path", "rule", "score", "verdict")


def parse_host_and_path(url: Column) -> Column:
    host, path = (
        F.regexp_extract(text_or_empty(url), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return F.struct(ascii_lower(host).alias("host"), path.alias("path"))


def build_seed_examples(
    pages: DataFrame, blocked_words: Sequence[str] = BLOCKED_HOST_WORDS
) -> DataFrame:
    """Build training examples from an unlabelled crawl. A URL is ``rejected`` if its host contains a blocked word."""
    host_words = extract_matches(parse_host_and_path(F.col("url"))["host"], "[a-z]+")
    blocklist = collection_literal(list(blocked_words), "array<string>")
    return pages.select(
        "url", F.arrays_overlap(host_words, blocklist).alias("rejected")
    )


def find_lowest_cutoff(accepted_scores: DataFrame, max_false_blocks: float) -> float:
    """Return the lowest non-negative cutoff with a false positive rate of at most ``max_false_blocks``."""
    bucket = F.greatest(F.ceil(F.col("score") / SCORE_STEP), F.lit(0))
    histogram = sorted(accepted_scores.groupBy(bucket).count().collect(), reverse=True)
    false_positive_budget = max_false_blocks * sum(count for _, count in histogram)
    for bucket, count in histogram:
        false_positive_budget -= count
        if false_positive_budget < 0:
            return bucket * SCORE_STEP
    return 0.0


def _best_matching_rule(rules: Sequence[UrlRule]) -> Column:
    ranked = sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            -len(rule.host),
            rule.verdict != BLOCK,
        ),
    )
    rule_array = collection_literal(
        [rule._asdict() for rule in ranked],
        "array<struct<verdict:string,host:string,path:string>>",
    )

    def matches_url(rule: Column) -> Column:
        dotted_host, dotted_rule = (
            F.concat(F.lit("."), host) for host in (F.col("host"), rule["host"])
        )
        return dotted_host.endswith(dotted_rule) & F.col("path").startswith(
            rule["path"]
        )

    return F.get(F.filter(rule_array, matches_url), 0)


def _ngram_context() -> Column:
    return F.left("ending", F.length("ending") - 1)


def _count_contexts(counts: DataFrame) -> DataFrame:
    """Count the total and distinct characters that follow each context, per class."""
    totals = [F.sum(label).alias(f"{label}_total") for label in CLASSES]
    distinct_counts = [
        F.count_if(F.col(label) > 0).alias(f"{label}_kinds") for label in CLASSES
    ]
    return counts.groupBy(_ngram_context().alias("context")).agg(
        *totals, *distinct_counts
    )


def _witten_bell_probability(label: str) -> Column:
    """Return the Witten-Bell smoothed probability, weighting each lower order by the number of distinct successors."""

    def interpolate(lower_order_prob: Column, level: Column) -> Column:
        total = level[f"{label}_total"]
        n_distinct = level[f"{label}_kinds"]
        return F.when(
            total > 0,
            (level[label] + n_distinct * lower_order_prob) / (total + n_distinct),
        ).otherwise(lower_order_prob)

    return F.aggregate("levels", F.lit(UNSEEN_CHAR_PROBABILITY), interpolate)
