"""Quality filtering with cutoffs calibrated to bound the false rejection rate.

Each rule has cutoff levels (the ``rung`` column) ranging from lenient to strict. For every stratum and
level, an exact binomial test on labelled documents checks whether the combined rules reject too many good
documents. Fixed-sequence testing across levels and a Bonferroni correction across strata make the bound
hold simultaneously for all passing levels; see Angelopoulos et al., "Learn then Test" (2021). Each rule then
uses the cutoff that best classifies the labelled documents, no stricter than the highest passing level.

Only built-in Spark expressions are used, and no text is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobatlas.functions.arrays import let, map_sliding_windows, places, total
from jobatlas.functions.constants import collection_literal
from jobatlas.llm.expressions import WORD, extract_matches, text_or_empty
from jobatlas.llm.frames import expand_struct, pack_rows, unpack_rows
from jobatlas.operators import skew
from jobatlas.sources.scratch import materialize

# Base rules, which are not calibrated: minimum word count and maximum percentage of words in repeated n-grams.
MIN_WORDS = 20
REPEAT_NGRAM_SIZE = 8
MAX_REPEAT_PERCENT = 30

N_CUTOFF_LEVELS = 32


class QualityRule(NamedTuple):
    """Rejects a document when the ratio of its ``amount`` signal to its ``per`` signal exceeds a cutoff."""

    name: str
    amount: str
    per: str
    lenient: float
    strict: float

    def value(self) -> Column:
        return F.col(self.amount) / F.greatest(F.col(self.per), F.lit(1))

    def ladder(self) -> list[float]:
        """Return the cutoffs for levels 1 to ``N_CUTOFF_LEVELS``. Level 0 disables the rule."""
        return [
            self.lenient
            * (self.strict / self.lenient) ** (step / (N_CUTOFF_LEVELS - 1))
            for step in range(N_CUTOFF_LEVELS)
        ]

    def first_rejecting_rung(self) -> Column:
        return (
            F.size(
                F.filter(
                    collection_literal(self.ladder(), "array<double>"),
                    lambda cutoff: self.value() <= cutoff,
                )
            )
            + 1
        )


RULES = (
    QualityRule("symbols", "n_symbols", "n_words", 2.0, 0.05),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", 0.9, 0.3),
    QualityRule("echoed_words", "n_echoed_words", "n_words", 0.8, 0.1),
    QualityRule("capitals", "n_capitals", "word_chars", 0.9, 0.15),
    QualityRule("non_letters", "n_non_letters", "word_chars", 0.9, 0.25),
    QualityRule("long_words", "word_chars", "n_words", 30.0, 8.0),
)


@dataclass(frozen=True)
class RiskLimits:
    """With probability ``1 - error_level``, no stratum's false rejection rate exceeds ``false_rejection``.

    The rate is measured over good documents that pass the base rules. Strata with fewer than ``min_good_labels``
    good texts are pooled with the null stratum. If no level passes on the pool's own labels, it falls back to
    cutoffs tested on all labelled texts, in which case the bound holds overall rather than for the pool alone.
    """

    false_rejection: float = 0.05
    error_level: float = 0.05
    min_good_labels: int = 150


def evaluate_quality(
    documents: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    limits: RiskLimits = RiskLimits(),
    rules: tuple[QualityRule, ...] = RULES,
) -> DataFrame:
    """Add the ``signals`` of ``text``, ``failed_rules`` and ``kept``, using cutoffs calibrated on ``labels``.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad); null labels and ids are ignored. Every
    row, including duplicates, is evaluated on its full text. Null text is treated as empty and fails the base
    rules. If no level passes calibration, for example when there are no labels, only the base rules apply.
    Empty input produces an empty result. Existing columns are preserved unless an added column has the same name.
    """
    return apply_cutoffs(
        documents,
        calibrate_cutoffs(documents, labels, stratum_col, limits, rules),
        stratum_col,
        rules,
    )


def filter_by_quality(
    documents: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    limits: RiskLimits = RiskLimits(),
    rules: tuple[QualityRule, ...] = RULES,
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as ``kept``, with only their original columns."""
    cutoffs = calibrate_cutoffs(documents, labels, stratum_col, limits, rules)
    return unpack_rows(
        _evaluate_rules(documents, cutoffs, stratum_col, rules).filter("kept")
    )


def signals(text: Column) -> Column:
    """Return a struct of the counts used by the quality rules, plus the ``base_failed`` flag."""

    def build_signals(words: Column, lines: Column, n_repeated: Column) -> Column:
        n_words = F.size(words).cast("long")
        counts = {
            "n_words": n_words,
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": n_repeated,
            "n_lines": F.size(lines),
            "n_echoed_words": F.size(
                F.filter(words, lambda word, index: word == F.get(words, index - 1))
            ),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_non_letters": F.regexp_count(text, F.lit(r"[^\p{L}\p{M}\s]")),
        }
        base_failed = (n_words < MIN_WORDS) | (
            n_repeated * 100 > n_words * MAX_REPEAT_PERCENT
        )
        count_cols = [count.cast("long").alias(name) for name, count in counts.items()]
        return F.struct(*count_cols, base_failed.alias("base_failed"))

    nonblank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return let(
        extract_matches(text, WORD),
        lambda words: let(
            nonblank_lines,
            lambda lines: let(
                _count_repeated_words(words),
                lambda n_repeated: build_signals(words, lines, n_repeated),
            ),
        ),
    )


def calibrate_cutoffs(
    documents: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    limits: RiskLimits = RiskLimits(),
    rules: tuple[QualityRule, ...] = RULES,
) -> DataFrame:
    """Return cutoffs per ``stratum`` with enough good labels, plus a null row for the rest if a level passes for them.

    The null (pooled) row uses the pool's own labels, falling back to all labelled texts, which are tested as
    an additional stratum. It never uses a level that rejects too many of the pool's own good texts.

    ``cutoffs`` maps each rule name to its cutoff, or null if the rule is disabled. ``rung`` is the highest
    passing level, at which rejecting ``good_rejected`` of ``n_good`` texts gave ``p_value``. The levels are
    fixed in advance, so all labelled texts serve as holdout data. Duplicate texts count once, and are treated
    as bad if any of their labels is bad.
    """
    curves = materialize(
        _compute_rejection_curves(
            _build_holdout(documents, labels, stratum_col, rules), limits
        )
    )
    combined_curves = curves.filter("rule = 0")
    max_rejected = F.col("n_good") * limits.false_rejection
    # The overall set counts as an extra test only if some stratum is unpooled. Otherwise it is the same as the pool.
    n_strata, first_unsafe_level = combined_curves.agg(
        F.count_if((F.col("rung") == 0) & ~F.col("overall"))
        + F.sign(F.count("stratum")),
        F.min(
            F.when(
                F.col("stratum").isNull() & (F.col("good_rejected") > max_rejected),
                F.col("rung"),
            )
        ),
    ).first()
    # Rejections never decrease with the level, so fixed-sequence testing stops after the highest passing level.
    # An unpooled stratum with no passing level stays at level 0, since the fallback cutoffs would violate its limit.
    rules_disabled = F.col("stratum").isNotNull() & (F.col("rung") == 0)
    test_result = F.struct(
        (~F.col("overall")).alias("own"), "rung", "n_good", "good_rejected", "p_value"
    )
    max_levels = (
        combined_curves.filter(
            rules_disabled
            | ((F.col("rung") > 0) & (F.col("good_rejected") < max_rejected))
        )
        .filter(
            ~F.col("overall")
            | (F.col("rung") < (first_unsafe_level or N_CUTOFF_LEVELS + 1))
        )
        .withColumn(
            "p_value",
            binomial_cdf(
                F.col("good_rejected"), F.col("n_good"), limits.false_rejection
            ),
        )
        .filter(
            rules_disabled | (F.col("p_value") <= limits.error_level / max(n_strata, 1))
        )
        .groupBy(F.col("stratum").alias("tested"))
        .agg(F.max(test_result).alias("evidence"))
    )
    same_sample = F.col("stratum").eqNullSafe(F.col("tested")) & (
        F.col("overall") != F.col("evidence.own")
    )
    join_condition = same_sample & (F.col("rung") <= F.col("evidence.rung"))
    option = F.struct(
        (F.col("good_rejected") - F.col("bad_rejected")).alias("cost"), "rung"
    )
    # Break ties with the middle level to leave a margin from both the good and the bad examples.
    best_options = F.filter(
        "options", lambda other: other["cost"] == F.col("options")[0]["cost"]
    )
    best_level = F.get(best_options, (F.size(best_options) / 2).cast("int"))["rung"]
    rule_name = F.element_at(
        collection_literal([rule.name for rule in rules], "array<string>"),
        F.col("rule"),
    )
    cutoff_grid = F.element_at(
        collection_literal([rule.ladder() for rule in rules], "array<array<double>>"),
        F.col("rule"),
    )
    return materialize(
        curves.filter("rule > 0")
        .join(max_levels, join_condition)
        .groupBy("stratum", "evidence", "rule")
        .agg(F.sort_array(F.collect_list(option)).alias("options"))
        .groupBy("stratum", "evidence")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct(rule_name, F.get(cutoff_grid, best_level - 1)))
            ).alias("cutoffs")
        )
        .select("stratum", "cutoffs", "evidence.*")
        .drop("own")
    )


def apply_cutoffs(
    documents: DataFrame,
    cutoffs: DataFrame,
    stratum_col: str = "lang",
    rules: tuple[QualityRule, ...] = RULES,
) -> DataFrame:
    """Evaluate ``documents`` against the output of ``calibrate_cutoffs``. Missing strata use the pooled cutoffs."""
    evaluated = _evaluate_rules(documents, cutoffs, stratum_col, rules)
    return unpack_rows(evaluated, *evaluated.columns[1:])


def binomial_cdf(successes: Column, trials: Column, rate: float) -> Column:
    """Compute the exact binomial CDF at ``successes``. Terms are kept in log space because the first may underflow."""

    def make_state(log_term: Column, tail: Column) -> Column:
        return F.struct(log_term.alias("log_term"), tail.alias("tail"))

    def add_term(acc: Column, k: Column) -> Column:
        log_ratio = F.log((trials - k) / (k + 1) * (rate / (1 - rate)))
        return make_state(
            acc["log_term"] + log_ratio, acc["tail"] + F.exp(acc["log_term"])
        )

    return F.aggregate(
        F.sequence(F.lit(0), successes),
        make_state(trials * math.log1p(-rate), F.lit(0.0)),
        add_term,
    )["tail"]


def _evaluate_rules(
    documents: DataFrame,
    cutoffs: DataFrame,
    stratum_col: str,
    rules: tuple[QualityRule, ...],
) -> DataFrame:
    """Return each packed ``row`` with its signals, ``failed_rules`` and ``kept``."""
    pooled_row = cutoffs.filter(F.col("stratum").isNull()).first()
    fallback = collection_literal(
        pooled_row["cutoffs"] if pooled_row else {}, "map<string,double>"
    )
    rows = pack_rows(documents, F.col(stratum_col).cast("string").alias("stratum"))
    rows = skew.salted_join(
        rows,
        cutoffs.select("stratum", "cutoffs"),
        ["stratum"],
        ["row.doc_id", "row.text"],
        "left",
    )
    with_signals = rows.select(
        "row",
        F.coalesce("cutoffs", fallback).alias("cutoffs"),
        expand_struct(let(text_or_empty("row.text"), signals)),
    )
    failed_rules = [
        F.when(rule.value() > F.col("cutoffs")[rule.name], rule.name) for rule in rules
    ]
    return (
        with_signals.withColumn("failed_rules", F.array_compact(F.array(*failed_rules)))
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .drop("cutoffs")
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams of size ``REPEAT_NGRAM_SIZE`` that occur more than once."""

    def build_ngram(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", F.slice(words, start, REPEAT_NGRAM_SIZE)).alias("text"),
            start.alias("start"),
        )

    def count_covered_words(starts: Column) -> Column:
        return total(
            F.transform(
                starts,
                lambda start, index: F.least(
                    start - F.get(starts, index - 1), F.lit(REPEAT_NGRAM_SIZE)
                ),
            )
        )

    repeated = _find_duplicates_by_key(
        F.transform(_find_candidate_repeat_starts(words), build_ngram),
        lambda ngram: ngram["text"],
    )
    return let(F.sort_array(repeated["start"]), count_covered_words)


def _find_candidate_repeat_starts(words: Column) -> Column:
    """Return the start positions of n-grams with colliding hashes.

    Only these n-grams need to be built as strings, and most texts have none. Each word is hashed once to
    an ASCII character, so an n-gram is a short byte slice.
    """

    def hash_ngrams(word_hashes: Column) -> Column:
        starts = places(F.length(word_hashes) - REPEAT_NGRAM_SIZE + 1)
        return F.transform(
            starts,
            lambda start: F.hash(F.substring(word_hashes, start, REPEAT_NGRAM_SIZE)),
        )

    def find_collisions(hashes: Column) -> Column:
        # Pack the hash (high 32 bits) and start position (low 32 bits) into a long, which sorts faster than a struct.
        packed = F.transform(
            hashes,
            lambda ngram_hash, index: F.shiftleft(ngram_hash.cast("long"), 32)
            + index
            + 1,
        )
        collisions = _find_duplicates_by_key(
            packed, lambda value: F.shiftright(value, 32)
        )
        starts = F.transform(
            collisions, lambda value: F.pmod(value, F.lit(1 << 32)).cast("int")
        )
        return F.when(
            F.size(F.array_distinct(hashes)) < F.size(hashes), starts
        ).otherwise(F.array())

    word_hashes = F.array_join(
        F.transform(words, lambda word: F.char(F.crc32(word) % 128)), ""
    ).cast("binary")
    return let(let(word_hashes, hash_ngrams), find_collisions)


def _find_duplicates_by_key(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return all elements whose ``key`` is duplicated. Sorting ``values`` must make equal keys adjacent."""

    def keep_duplicates(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, index: Column) -> Column:
            return key(value).isin(
                key(F.get(sorted_values, index - 1)),
                key(F.get(sorted_values, index + 1)),
            )

        return F.filter(sorted_values, is_duplicate)

    return let(F.sort_array(values), keep_duplicates)


def _build_holdout(
    documents: DataFrame,
    labels: DataFrame,
    stratum_col: str,
    rules: tuple[QualityRule, ...],
) -> DataFrame:
    """Return the distinct labelled texts that pass the base rules, with each rule's first rejecting level.

    Each text appears twice: once in its own stratum, and once with a null stratum in the ``overall`` set.
    """
    valid_labels = labels.select(
        "doc_id", F.col("quality").cast("boolean").alias("good")
    ).dropna()
    valid_labels = valid_labels.withColumn(
        "doc_id", F.col("doc_id").cast(documents.schema["doc_id"].dataType)
    )
    texts = documents.select(
        "doc_id", F.col(stratum_col).cast("string").alias("stratum"), "text"
    )
    return (
        skew.bloom_prefilter(texts, valid_labels, "doc_id")
        .withColumn("text_hash", F.xxhash64("text"))
        .select(
            "doc_id",
            "stratum",
            "text_hash",
            expand_struct(let(text_or_empty("text"), signals)),
        )
        .filter(~F.col("base_failed"))
        .select(
            "doc_id",
            "stratum",
            "text_hash",
            F.array(*map(QualityRule.first_rejecting_rung, rules)).alias("rungs"),
        )
        .join(valid_labels.distinct(), "doc_id")
        .withColumn("overall", F.explode(F.array(F.lit(False), F.lit(True))))
        .withColumn("stratum", F.when(~F.col("overall"), F.col("stratum")))
        .groupBy("overall", "stratum", "text_hash", "rungs")
        .agg(F.bool_and("good").alias("good"))
    )


def _compute_rejection_curves(holdout: DataFrame, limits: RiskLimits) -> DataFrame:
    """Count the good and bad texts rejected per stratum, rule and level. Rule 0 represents all rules combined."""
    rejection_levels = F.posexplode(
        F.array_prepend("rungs", F.array_min("rungs"))
    ).alias("rule", "first")
    has_enough_labels = (
        F.sum("good").over(Window.partitionBy("stratum", "rule"))
        >= limits.min_good_labels
    )
    is_rejected = (F.col("first") <= F.col("rung")).cast("long")
    return (
        holdout.select("overall", "stratum", "good", rejection_levels)
        .groupBy("overall", "stratum", "rule", "first")
        .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
        .withColumn("stratum", F.when(has_enough_labels, F.col("stratum")))
        .withColumn("rung", F.explode(F.sequence(F.lit(0), F.lit(N_CUTOFF_LEVELS))))
        .groupBy("overall", "stratum", "rule", "rung")
        .agg(
            F.sum("good").alias("n_good"),
            F.sum(is_rejected * F.col("good")).alias("good_rejected"),
            F.sum(is_rejected * F.col("bad")).alias("bad_rejected"),
        )
    )
