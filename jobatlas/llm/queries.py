"""Predefined queries. Each takes a SparkSession and a data directory and applies one operator to a full table."""

from __future__ import annotations

import hashlib
import math
from itertools import cycle, groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobatlas.llm import chat_format, language_id, url_filter
from jobatlas.llm.decontamination import measure_contamination
from jobatlas.llm.expressions import text_or_empty
from jobatlas.llm.main_text import with_main_text
from jobatlas.llm.minhash import SimilarityConfig
from jobatlas.llm.mixing import DataMix, MixConfig
from jobatlas.llm.near_duplicates import near_duplicates
from jobatlas.llm.personal_data import with_pii_spans
from jobatlas.llm.quality import evaluate_quality
from jobatlas.llm.recognizers import RECOGNIZERS
from jobatlas.llm.url_filter import ALLOW, BLOCK, UrlRule
from jobatlas.operators import skew
from jobatlas.sources.scratch import materialize
from jobatlas.sources.tables import repartition_small_scan

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)

# Weights are assigned round-robin, in source order.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_RECIPE = MixConfig(scale=1.5, max_epochs=2)

# Maximum size of a conversation that is aggregated into a single value for hashing.
GATHERED_BYTES = 8 << 20


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read(spark, data_dir, "documents"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    pages = with_main_text(repartition_small_scan(read(spark, data_dir, "pages")))
    return pages.select(
        "page_id", "url", "text", "n_chars", "n_blocks", "n_kept_blocks"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with at least 85% Jaccard similarity on 3-word shingles."""
    return near_duplicates(
        read_documents(spark, data_dir),
        SimilarityConfig(shingle_words=3, threshold=0.85),
    ).drop("n_rows")


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format conversations into windows, parse them back and return digests of their turns and loss text.

    Spark cannot hash incrementally, so conversations larger than ``GATHERED_BYTES`` are hashed in chunks on the driver.
    """
    turns = turns.select(
        "conv_id", "turn", "role", "text", F.struct("conv_id").alias("conversation")
    )
    n_bytes = F.sum(
        F.octet_length(_serialize_turn(text_or_empty("role"), text_or_empty("text")))
    ).alias("n_bytes")
    oversized = materialize(
        turns.groupBy("conversation")
        .agg(n_bytes)
        .filter(F.col("n_bytes") > GATHERED_BYTES)
    )
    oversized_bytes = oversized.agg(F.sum("n_bytes")).first()[0]
    if not oversized_bytes:
        return _compute_digests_aggregated(_format_and_parse_windows(turns))

    def build_windows(join_type: str) -> DataFrame:
        return _format_and_parse_windows(
            skew.salted_join(
                turns, oversized, ["conversation"], ["turn", "text"], join_type
            )
        )

    streamed = _compute_digests_streamed(
        materialize(build_windows("left_semi")),
        math.ceil(oversized_bytes / GATHERED_BYTES),
    )
    return _compute_digests_aggregated(build_windows("left_anti")).unionByName(streamed)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's span count per ``certain`` PII kind, a digest of those spans, and all its spans."""
    certain_kinds = [
        recognizer.kind for recognizer in RECOGNIZERS if recognizer.certain
    ]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
        )

    return with_pii_spans(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            _array_size_as_long(filter_spans(kind)).alias(f"n_{kind}")
            for kind in certain_kinds
        ),
        F.sha2(serialize_spans(filter_spans(*certain_kinds)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL with ``URL_RULES``, falling back to a model trained on the crawl's blocklisted hosts."""
    pages = read(spark, data_dir, "pages").select("page_id", "url")
    classified = url_filter.classify_urls(
        pages, URL_RULES, url_filter.UrlModel(url_filter.build_seed_examples(pages))
    )
    return classified.select("page_id", "host", "path", "rule", "verdict", "score")


def build_standard_mix(documents: DataFrame) -> DataMix:
    return DataMix(
        documents,
        lambda sources: list(islice(cycle(SOURCE_WEIGHTS), len(sources))),
        MIX_RECIPE,
    )


def mix_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix uses from each document, with its source's size and target."""
    return build_standard_mix(read_documents(spark, data_dir)).usage()


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document. One third are marked ``held_out`` and excluded from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    documents = read_documents(spark, data_dir).select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    model = language_id.train_language_model(documents.filter(~F.col("held_out")))
    return language_id.with_language(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score", "family_pred"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by benchmark 13-grams, and summarize the matching items."""
    item_ids = F.concat_ws(",", F.sort_array(F.col("item_ids").cast("array<string>")))
    return measure_contamination(
        read_documents(spark, data_dir), read(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size_as_long(F.col("item_ids")).alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it passes rules calibrated per language on ``labels``."""
    documents = read_documents(spark, data_dir).select("doc_id", "text", "lang")
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated = evaluate_quality(documents, read(spark, data_dir, "labels"))
    failed_rules = F.concat_ws(",", "failed_rules").alias("failed_rules")
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", failed_rules)


def _array_size_as_long(values: Column) -> Column:
    return F.size(values).cast("long")


def _serialize_turn(role: Column, text: Column) -> Column:
    return F.concat_ws("\n", role, text, F.lit(""))


def _format_and_parse_windows(turns: DataFrame) -> DataFrame:
    """Format conversations and return one row per window with its serialized new ``turns`` and ``loss`` text."""
    return chat_format.format_chats(turns).select(
        "conv_id",
        "first_turn",
        F.transform(
            chat_format.extract_new_turns(),
            lambda turn: _serialize_turn(turn["role"], turn["text"]),
        ).alias("turns"),
        chat_format.extract_loss_text().alias("loss"),
        F.length("text").alias("formatted_chars"),
    )


def _conversation_totals(windows: DataFrame, *extra_aggs: Column) -> DataFrame:
    return windows.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        F.sum(F.length("loss")).alias("loss_chars"),
        F.sum("formatted_chars").alias("formatted_chars"),
        F.count("*").alias("n_windows"),
        *extra_aggs,
    )


def _compute_digests_aggregated(windows: DataFrame) -> DataFrame:
    """Compute totals and digests for conversations small enough to aggregate into a single value."""
    sorted_windows = F.sort_array(
        F.collect_list(F.struct("first_turn", "turns", "loss"))
    ).alias("windows")
    return _conversation_totals(windows, sorted_windows).select(
        "conv_id",
        "n_turns",
        F.sha2(F.concat_ws("", F.flatten("windows.turns")), 256).alias("turns_sha256"),
        "loss_chars",
        F.sha2(F.concat_ws("", "windows.loss"), 256).alias("loss_sha256"),
        "formatted_chars",
        "n_windows",
    )


def _compute_digests_streamed(windows: DataFrame, n_partitions: int) -> DataFrame:
    """Compute totals and digests for conversations of any size, reading one sorted partition at a time on the driver."""
    sort_keys = ["conv_id", "first_turn"]
    chunks = windows.select(
        *sort_keys,
        F.concat_ws("", "turns").cast("binary"),
        F.col("loss").cast("binary"),
    )
    sorted_chunks = (
        chunks.repartitionByRange(n_partitions, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .toLocalIterator()
    )
    rows = []
    for conv_id, conversation in groupby(sorted_chunks, lambda chunk: chunk["conv_id"]):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        for *_, turns, loss in conversation:
            turns_hash.update(turns)
            loss_hash.update(loss)
        rows.append(
            {
                "digested": conv_id,
                "turns_sha256": turns_hash.hexdigest(),
                "loss_sha256": loss_hash.hexdigest(),
            }
        )
    schema = f"digested {windows.schema['conv_id'].dataType.simpleString()}, turns_sha256 string, loss_sha256 string"
    digests = windows.sparkSession.createDataFrame(pa.Table.from_pylist(rows), schema)
    return (
        _conversation_totals(windows)
        .join(digests, F.col("conv_id").eqNullSafe(F.col("digested")))
        .drop("digested")
    )
