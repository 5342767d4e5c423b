"""Normalize job titles and group them into occupations and job families."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobatlas.functions.arrays import map_sliding_windows
from jobatlas.functions.constants import collection_literal
from jobatlas.functions.text import distinct_values, normalize_text, words
from jobatlas.operators import selection, skew
from jobatlas.sources.scratch import materialize

LABEL = "degree_classification"

# Words that indicate seniority rather than occupation.
LEVEL_WORDS = (
    "senior sr junior jr lead staff principal trainee intern i ii iii iv".split()
)

# Matches bracketed text or text after a separator, which names a team, location or employment terms.
_QUALIFIER = r"(?s)\([^)]*\)|\[[^\]]*\]|(?:[,:;|]|\s[-–—/]\s).*"

# A title is merged into an occupation it contains if that occupation is at least this many times as frequent.
MERGE_RATIO = 10

# A search title is typical of an occupation if its lift, P(title | occupation) / P(title), is at least
# this value and it finds at least half as many of the occupation's postings as the main search title does.
MIN_LIFT = 1.5


def frequent_job_titles(postings: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the job titles that make up at least ``min_share`` of each label's postings, using a top-k sketch.

    Each task shuffles one fixed-size sketch per label, regardless of title cardinality. The count error
    is under a tenth of ``min_share``, so titles slightly below the threshold may also be returned.
    """
    titles = selection.filter_labelled(postings).select(
        LABEL, normalize_text(F.col("jobtitle")).alias("job_name")
    )
    sketch = F.expr(
        f"approx_top_k(job_name, {math.ceil(2 / min_share)}, {math.ceil(40 / min_share)})"
    )
    return (
        titles.filter(F.col("job_name") != "")
        .groupBy(LABEL)
        .agg(sketch.alias("top"), F.count("*").alias("label_total"))
        .select(
            LABEL, F.inline("top").alias("job_name", "approx_postings"), "label_total"
        )
        .filter(F.col("approx_postings") >= F.col("label_total") * (0.9 * min_share))
    )


def occupation(jobtitle: Column) -> Column:
    """Lowercase a job title and strip seniority, qualifiers and punctuation. Return null if no words remain."""

    def strip_level_words(text: Column) -> Column:
        core_words = F.array_except(words(text), F.lit(LEVEL_WORDS))
        return F.nullif(F.array_join(core_words, " "), F.lit(""))

    # Fall back to the full title for cases like 'Lead, Data Science', where the occupation follows the comma.
    return F.coalesce(
        strip_level_words(F.regexp_replace(jobtitle, _QUALIFIER, " ")),
        strip_level_words(jobtitle),
    )


def job_title_families(postings: DataFrame) -> DataFrame:
    """Return each distinct ``jobtitle`` with its ``occupation``, ``family`` and posting count.

    Text normalization maps 'Sr. Data Scientist (Remote)' to data scientist, but cannot detect synonyms
    such as predictive modeller. Occupations with the same typical search titles are therefore grouped
    into a family, named after its most frequent occupation. An occupation with no typical search title
    forms its own family. Titles with no words get a null occupation and family.
    """
    search_titles = F.sort_array(
        distinct_values(F.transform("search_title", lambda title: F.lower(title)))
    )
    title_counts = materialize(
        postings.filter(F.col("jobtitle").isNotNull())
        .groupBy("jobtitle", search_titles.alias("titles"))
        .agg(F.count("*").alias("n"), occupation(F.col("jobtitle")).alias("core"))
    )
    mapped_titles = materialize(
        skew.salted_join(
            title_counts,
            _merge_rare_titles(title_counts),
            ["core"],
            ["jobtitle", "titles"],
            "left",
        )
    )
    titles = mapped_titles.groupBy("jobtitle", "occupation").agg(
        F.sum("n").alias("n_postings")
    )
    return skew.salted_join(
        titles,
        _assign_families(mapped_titles.dropna()),
        ["occupation"],
        ["jobtitle"],
        "left",
        mapped_titles,
    ).select(
        "jobtitle",
        "occupation",
        F.coalesce("family", "occupation").alias("family"),
        "n_postings",
    )


def demand_by_family(postings: DataFrame) -> DataFrame:
    """Count labelled postings per job family and label, with each label's ``share`` of the family."""
    counts = (
        selection.filter_labelled(postings)
        .groupBy("jobtitle", LABEL)
        .count()
        .join(job_title_families(postings).dropna(), "jobtitle")
        .groupBy("family", LABEL)
        .agg(F.sum("count").alias("n_postings"))
    )
    return counts.withColumn(
        "share",
        F.col("n_postings") / F.sum("n_postings").over(Window.partitionBy("family")),
    )


def _merge_rare_titles(title_counts: DataFrame) -> DataFrame:
    """Map each ``core`` to the longest core it contains that meets ``MERGE_RATIO``, or to itself if none does."""
    cores = (
        title_counts.dropna()
        .groupBy("core")
        .agg(F.sum("n").alias("n"), F.split("core", " ").alias("words"))
    )
    frequent_cores = cores.filter(F.col("n") >= MERGE_RATIO).selectExpr(
        "xxhash64(words) as run", "size(words) as length", "core as part", "n as part_n"
    )
    # Only n-grams as long as a frequent core can match, and N words in total allow only about sqrt(2N) distinct lengths.
    lengths = collection_literal(
        [row.length for row in frequent_cores.select("length").distinct().collect()],
        "array<int>",
    )
    ngram_hashes = F.flatten(
        F.transform(
            lengths,
            lambda length: map_sliding_windows(F.col("words"), length, F.xxhash64),
        )
    )
    ngrams = cores.withColumn("core_id", F.md5("core")).select(
        "core_id", "n", F.explode(ngram_hashes).alias("run")
    )
    merge_targets = (
        skew.salted_join(ngrams, frequent_cores, ["run"], ["core_id"])
        .filter(F.col("part_n") >= MERGE_RATIO * F.col("n"))
        .groupBy("core_id")
        .agg(F.max(F.struct("length", "part_n", "part"))["part"].alias("part"))
    )
    merged = cores.join(merge_targets, F.md5("core") == F.col("core_id"), "left")
    return merged.select("core", F.coalesce("part", "core").alias("occupation"))


def _assign_families(mapped_titles: DataFrame) -> DataFrame:
    """Assign a ``family`` to each occupation that has a typical search title."""
    occupation_counts = mapped_titles.groupBy("occupation").agg(
        F.sum("n").alias("size")
    )
    pair_counts = materialize(
        mapped_titles.withColumn("title", F.explode("titles"))
        .groupBy("occupation", "title")
        .agg(F.sum("n").alias("n"))
        .join(occupation_counts, "occupation")
    )
    total = mapped_titles.agg(F.sum("n")).first()[0]
    base_rates = pair_counts.groupBy("title").agg(
        (F.sum("n") / F.lit(total)).alias("usual_share")
    )
    high_lift_pairs = skew.salted_join(
        pair_counts, base_rates, ["title"], ["occupation"]
    ).filter(F.col("n") / F.col("size") >= MIN_LIFT * F.col("usual_share"))
    max_counts = high_lift_pairs.groupBy("occupation").agg(F.max("n").alias("main"))
    # Fingerprint the set of typical titles with two 64-bit hashes to avoid collecting it.
    fingerprint = F.array(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "title")) for seed in (1, 2))
    )
    profiles = materialize(
        skew.salted_join(
            high_lift_pairs,
            max_counts,
            ["occupation"],
            ["title"],
            counted_on=pair_counts,
        )
        .filter(2 * F.col("n") >= F.col("main"))
        .groupBy("occupation", "size")
        .agg(fingerprint.alias("typical"))
    )
    most_common = F.min(F.struct(-F.col("size"), "occupation"))["occupation"]
    family_names = profiles.groupBy("typical").agg(most_common.alias("family"))
    return skew.salted_join(profiles, family_names, ["typical"], ["occupation"]).select(
        "occupation", "family"
    )
