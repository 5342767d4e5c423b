"""Detect benchmark contamination in a corpus with a prefix-filtered set similarity join.

Each benchmark item is split into sliding windows, each represented as a set of (offset, shingle) pairs.
A document span that matches ``needed`` of a window's ``m`` shingles must match at least one of any
``m - needed + 1`` of them, so only that many, the rarest in the corpus, are joined; see Xiao et al.,
"Efficient Similarity Joins for Near Duplicate Detection" (2008). Each match determines the start of a
candidate span. Candidates within the document's bounds are verified by comparing the actual shingle text.

Only built-in Spark expressions are used. The corpus is scanned once and full texts are never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobatlas.functions.arrays import map_sliding_windows
from jobatlas.functions.text import ascii_lower
from jobatlas.llm.expressions import extract_matches, text_or_empty
from jobatlas.llm.frames import exclude_keys
from jobatlas.operators import skew
from jobatlas.sources.scratch import materialize

# Matches runs of ASCII letters, digits and non-ASCII characters. Expects lowercased text.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Sentinel shingle at position 0, which ensures that a document without matches still has a row.
WHOLE_DOCUMENT = ""


@dataclass(frozen=True)
class OverlapConfig:
    """Settings for matching benchmark text and flagging a document as contaminated.

    A window is ``window_words`` consecutive words of an item. If the item is shorter, or ``window_words``
    is None, the whole item is one window. A window matches a document span of the same length that has at
    least the fraction ``containment`` of its shingles at the same offsets, so 1 requires an exact match.
    """

    window_words: int | None = 13
    shingle_words: int = 5
    containment: float = 1.0
    contaminated_share: float = 0.05

    def __post_init__(self) -> None:
        if not 0 < self.containment <= 1:
            raise ValueError(
                f"Containment must lie above 0 and at most at 1, unlike {self.containment}."
            )


def measure_contamination(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Measure the overlap of each row of ``documents`` (``doc_id``, ``text``) with ``benchmark`` (``item_id``, ``text``).

    Returns ``doc_id``, ``text_hash``, ``n_words``, ``hit_words`` (1-based positions of the words in any
    matching span), their count ``n_hit``, the sorted matching ``item_ids``, and ``contaminated``.

    The full text of each row is searched independently, even if its id is duplicated or null. Null and
    empty texts have no words and never match. All items that share a window are listed, without
    duplicates; an item with a null id still contributes to ``hit_words``. An empty benchmark flags
    nothing, and an empty ``documents`` returns no rows. Other columns are ignored.
    """
    windows = materialize(_build_benchmark_windows(benchmark, config))
    postings = materialize(
        _build_shingle_postings(documents, windows, config.shingle_words)
    )
    doc_shingles = postings.filter("position > 0").select(
        "document", "n_words", "position", "shingle"
    )
    span_positions = F.sequence("start", F.col("start") + F.col("length") - 1)
    hits = (
        _verify_candidates(
            _find_candidate_spans(
                doc_shingles, _select_prefix_shingles(windows, doc_shingles)
            ),
            windows,
            doc_shingles,
        )
        .groupBy("document")
        .agg(
            _collect_union(span_positions).alias("hit_words"),
            _collect_union(F.col("item_ids")).alias("item_ids"),
        )
    )
    n_hit = F.size("hit_words").cast("long")
    meets_threshold = n_hit >= F.col("n_words") * _decimal_literal(
        config.contaminated_share
    )
    return (
        postings.filter("position = 0")
        .join(hits, "document", "left")
        .select(
            "doc_id",
            "text_hash",
            "n_words",
            *(F.coalesce(c, F.array()).alias(c) for c in hits.columns[1:]),
        )
        .withColumns({"n_hit": n_hit, "contaminated": (n_hit > 0) & meets_threshold})
    )


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows that ``measure_contamination`` flags as contaminated, preserving all columns."""
    contaminated_df = measure_contamination(documents, benchmark, config).filter(
        "contaminated"
    )
    join_key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    return exclude_keys(
        documents, join_key, contaminated_df.select(F.struct("doc_id", "text_hash"))
    )


def _tokenize(text_col: str) -> Column:
    return extract_matches(ascii_lower(text_or_empty(text_col)), WORD)


def _decimal_literal(fraction: float) -> Column:
    """Return an exact decimal literal, avoiding floating-point errors for counts exactly at the threshold."""
    return F.lit(Decimal(str(fraction)))


def _collect_union(values: Column) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(F.collect_set(values))))


def _build_benchmark_windows(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return each distinct window with a unique id, its item ids, shingles and minimum match count ``needed``."""
    words = F.col("words")
    length = F.size(words)
    shingles = map_sliding_windows(
        words,
        F.least(length, F.lit(config.shingle_words)),
        lambda ngram: F.concat_ws(" ", ngram),
    )
    return (
        benchmark.select("item_id", _tokenize("text").alias("words"))
        .filter(length > 0)
        .withColumn(
            "words",
            F.explode(
                map_sliding_windows(words, F.least(length, F.lit(config.window_words)))
            ),
        )
        .groupBy("words")
        .agg(F.collect_set("item_id").alias("item_ids"))
        .select("item_ids", length.alias("length"), shingles.alias("shingles"))
        .withColumn(
            "needed",
            F.ceil(F.size("shingles") * _decimal_literal(config.containment)).cast(
                "int"
            ),
        )
        .withColumn("window", F.monotonically_increasing_id())
    )


def _build_shingle_postings(
    documents: DataFrame, windows: DataFrame, shingle_words: int
) -> DataFrame:
    """Return every occurrence of a benchmark shingle in the documents, plus a few Bloom filter false positives.

    Items with fewer than ``shingle_words`` words are matched using shorter shingles.
    """
    short_lengths = (
        windows.filter(F.col("length") < shingle_words).select("length").distinct()
    )
    widths = [shingle_words, *(row["length"] for row in short_lengths.collect())]
    tokens = [F.col("run")[str(offset)] for offset in range(shingle_words)]
    position = F.col("position")
    shingles = [
        F.when(
            (position > 0) & tokens[width - 1].isNotNull(),
            F.concat_ws(" ", *tokens[:width]),
        )
        for width in widths
    ]
    shingles[0] = shingles[0].when(position == 0, WHOLE_DOCUMENT)

    # Zip shifted copies so each position carries only its n-gram; slicing per position would need the whole array.
    ngrams = F.arrays_zip(
        *(
            F.slice("words", offset + 1, F.size("words"))
            for offset in range(shingle_words)
        )
    )
    doc_cols = ["document", "doc_id", "text_hash", "n_words"]
    all_postings = (
        documents.select(
            "doc_id",
            F.xxhash64("text").alias("text_hash"),
            _tokenize("text").alias("words"),
        )
        .withColumns(
            {
                "n_words": F.size("words").cast("long"),
                "words": F.concat(F.array(F.lit("")), "words"),
            }
        )
        .withColumn("document", F.monotonically_increasing_id())
        .select(*doc_cols, F.posexplode(ngrams).alias("position", "run"))
        .select(*doc_cols, "position", F.explode(F.array(*shingles)).alias("shingle"))
        # Nulls are hashed too and may pass the Bloom filter, which at position 0 would duplicate the document.
        .filter(F.col("shingle").isNotNull())
    )
    sentinel_df = documents.sparkSession.range(1, numPartitions=1).select(
        F.lit(WHOLE_DOCUMENT)
    )
    return skew.bloom_prefilter(
        all_postings,
        windows.select(F.explode("shingles").alias("shingle")).union(sentinel_df),
        "shingle",
    )


def _select_prefix_shingles(windows: DataFrame, doc_shingles: DataFrame) -> DataFrame:
    """Select each window's rarest shingles, enough that any match must contain one. Break ties by lowest offset."""
    frequencies = doc_shingles.groupBy("shingle").agg(F.count("*").alias("frequency"))
    window_shingles = windows.select(
        "window",
        "length",
        "needed",
        F.posexplode("shingles").alias("offset", "shingle"),
    )
    sorted_by_frequency = F.sort_array(
        F.collect_list(F.struct("frequency", "offset", "shingle"))
    )
    return materialize(
        skew.salted_join(window_shingles, frequencies, ["shingle"], ["window"], "left")
        .fillna(0, "frequency")
        .groupBy("window", "length", "needed")
        .agg(sorted_by_frequency.alias("ordered"))
        .select(
            "window",
            "length",
            F.inline(F.slice("ordered", 1, F.size("ordered") - F.col("needed") + 1)),
        )
        .filter("frequency > 0")
        .drop("frequency")
    )


def _find_candidate_spans(doc_shingles: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return the spans that match one of a window's prefix shingles and fit within the document's bounds."""
    return (
        skew.salted_join(doc_shingles, prefixes, ["shingle"], ["document", "position"])
        .withColumn("start", F.col("position") - F.col("offset"))
        .filter(F.col("start").between(1, F.col("n_words") - F.col("length") + 1))
        .select("document", "start", "window")
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame, windows: DataFrame, doc_shingles: DataFrame
) -> DataFrame:
    """Return the candidates that match at least ``needed`` shingles, with the window's length and item ids."""
    span_keys = ["document", "start", "window"]
    verified = materialize(
        skew.salted_join(
            materialize(candidates),
            windows.select("window", "needed", "shingles"),
            ["window"],
            span_keys,
        )
        .select(
            *span_keys, "needed", F.posexplode("shingles").alias("offset", "shingle")
        )
        .withColumn("position", F.col("start") + F.col("offset"))
        .join(doc_shingles, ["document", "position", "shingle"], "left_semi")
        .groupBy(*span_keys, "needed")
        .count()
        .filter(F.col("count") >= F.col("needed"))
        .select(*span_keys)
    )
    return skew.salted_join(
        verified, windows.select("window", "length", "item_ids"), ["window"], span_keys
    )
