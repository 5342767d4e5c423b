"""Mix data sources according to target weights, producing shards of fixed-length blocks.

Each source's documents are concatenated and split into blocks. For each output shard, the number of slots
per source is sampled from a multinomial. A source's slots are numbered across all shards, and a keyed
permutation maps each number to a block, so blocks are sampled without replacement within an epoch. Slots
are then joined to blocks on the block index. Tokens are words, delimited by ASCII whitespace.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobatlas.functions.arrays import let
from jobatlas.llm.expressions import WORD, extract_matches, text_or_empty
from jobatlas.llm.minhash import combine_hashes, splitmix64_mix
from jobatlas.operators import skew
from jobatlas.sources.scratch import materialize

# Per-source sizes and targets are collected on the driver and sent to every task, so their number is capped.
MAX_SOURCES = 100_000

SOURCES_SCHEMA = pa.schema(
    {
        "source_index": "int64",
        "source": "string",
        "source_size": "int64",
        "target": "double",
    }
)

# A mapping of source to weight, or a function that returns weights for the sources sorted by code point, null last.
Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]


@dataclass(frozen=True)
class MixConfig:
    """Mix settings: target ``scale`` times the corpus word count, using each source at most ``max_epochs`` times."""

    scale: float = 1.0
    max_epochs: int = 2
    block_words: int = 1024
    shard_blocks: int = 4096
    seed: int = 0


class DataMix:
    """A weighted mix of ``documents`` (``doc_id``, ``source``, ``text``), planned eagerly on construction.

    The mix is deterministic regardless of row order or partitioning. Null is treated as a regular source,
    and sources without a weight are excluded. Null and empty texts have no words; long texts span multiple
    blocks. Rows are deduplicated on id, source and text; all other rows count separately, even if their
    ids are equal or null. Empty input produces an empty mix. Other columns are ignored.
    """

    def __init__(
        self, documents: DataFrame, weights: Weights, config: MixConfig = MixConfig()
    ):
        spark = documents.sparkSession
        self.recipe = config
        doc_key = F.struct(
            F.xxhash64(F.lit(config.seed), "doc_id", "text").alias("order"),
            "doc_id",
            "source",
        )
        self._texts = documents.select(
            doc_key.alias("document"), text_or_empty("text").alias("text")
        )
        word_count = F.regexp_count("text", F.lit(WORD)).cast("long")
        doc_sizes = materialize(
            self._texts.select(
                "document", "document.source", word_count.alias("size")
            ).distinct()
        )

        names, source_sizes = _collect_source_sizes(doc_sizes)
        source_weights = (
            weights(names)
            if callable(weights)
            else [weights.get(name, 0) for name in names]
        )
        targets = compute_source_targets(source_sizes, source_weights, config)
        columns = {
            "source_index": range(len(names)),
            "source": names,
            "source_size": source_sizes,
        }
        self.sources = spark.createDataFrame(
            pa.table(
                {**columns, "target": list(map(float, targets))}, schema=SOURCES_SCHEMA
            )
        )
        # Materialize the slots, or Spark estimates their row count from the number of shards and broadcasts them.
        self.slots = materialize(
            _assign_slots(
                spark, source_sizes, [round(target) for target in targets], config
            )
        )

        source_lookup = F.broadcast(
            self.sources.select("source_index", F.col("source").alias("name"))
        )
        indexed = doc_sizes.join(
            source_lookup, F.col("source").eqNullSafe(F.col("name"))
        ).drop("source", "name")
        order_by = ["document.order", "document.doc_id"]
        offsets = skew.with_preceding_aggregate(
            indexed, "offset", F.sum, F.col("size"), ["source_index"], order_by
        )
        self._layout = offsets.fillna(0, "offset")

    def usage(self) -> DataFrame:
        """Return each document's ``size`` and words ``taken``, plus its source, ``source_size`` and ``target``."""
        start = F.col("block") * self.recipe.block_words
        overlap = F.least(
            F.col("offset") + F.col("size"), start + F.col("n_words")
        ) - F.greatest("offset", start)
        return (
            self._layout.withColumn("block", F.explode_outer(self._blocks_spanned()))
            .join(self.slots, ["source_index", "block"], "left")
            .fillna(0, "n_words")
            .groupBy("document", "source_index", "size")
            .agg(F.sum(F.greatest(overlap, F.lit(0))).alias("taken"))
            .join(F.broadcast(self.sources), "source_index")
            .select(
                "document.doc_id", "size", "source_size", "target", "taken", "source"
            )
        )

    def blocks(self) -> DataFrame:
        """Return one block per ``shard`` and ``slot``, with its ``source``, ``epoch``, ``doc_ids`` and ``text``.

        Documents within a block are separated by a blank line. ``n_words`` is less than ``block_words`` only
        at the end of an epoch and in a source's last slot, which is truncated to meet the target exactly.
        """
        block_size = self.recipe.block_words

        def split_into_chunks(words: Column) -> Column:
            def build_chunk(block: Column) -> Column:
                start = F.greatest(block * block_size - F.col("offset"), F.lit(0))
                text = _join_word_slice(
                    words, start, (block + 1) * block_size - F.col("offset") - start
                )
                return F.struct(block.alias("block"), text.alias("piece"))

            return F.transform(self._blocks_spanned(), build_chunk)

        block_chunks = (
            self._texts.join(self._layout, "document")
            .select(
                "source_index",
                "offset",
                "document.doc_id",
                F.inline(
                    let(_split_keeping_whitespace(F.col("text")), split_into_chunks)
                ),
            )
            .groupBy("source_index", "block")
            .agg(
                F.sort_array(
                    F.collect_set(F.struct("offset", "doc_id", "piece"))
                ).alias("pieces")
            )
        )
        end = F.col("block") * block_size + F.col("n_words")
        full_text = F.array_join(F.col("pieces.piece"), "\n\n")
        truncated_text = _join_word_slice(
            _split_keeping_whitespace(full_text), F.lit(0), F.col("n_words")
        )
        text = F.when(F.col("n_words") == block_size, full_text).otherwise(
            truncated_text
        )
        doc_ids = F.filter("pieces", lambda chunk: chunk["offset"] < end)["doc_id"]
        return (
            block_chunks.join(self.slots, ["source_index", "block"])
            .join(F.broadcast(self.sources), "source_index")
            .select(
                "shard",
                "slot",
                "source",
                "epoch",
                "n_words",
                doc_ids.alias("doc_ids"),
                text.alias("text"),
            )
        )

    def _blocks_spanned(self) -> Column:
        block_size = self.recipe.block_words
        return F.expr(
            f"if(size > 0, sequence(offset div {block_size}, (offset + size - 1) div {block_size}), null)"
        )


def compute_source_targets(
    sizes: Sequence[int], weights: Sequence[float], config: MixConfig
) -> list[Fraction]:
    """Allocate the word budget by weight. Any excess over a source's epoch cap is redistributed, also by weight."""
    if len(weights) != len(sizes) or any(weight < 0 for weight in weights):
        raise ValueError("Every source needs a weight of 0 or more.")
    nonzero_weights = {
        index: Fraction(weight) for index, weight in enumerate(weights) if weight
    }
    words_left = Fraction(config.scale) * sum(sizes)
    weight_left = sum(nonzero_weights.values())
    targets = [Fraction(0)] * len(sizes)
    for index in sorted(
        nonzero_weights, key=lambda index: sizes[index] / nonzero_weights[index]
    ):
        targets[index] = min(
            words_left * nonzero_weights[index] / weight_left,
            Fraction(config.max_epochs * sizes[index]),
        )
        words_left -= targets[index]
        weight_left -= nonzero_weights[index]
    return targets


def compute_shard_counts(
    shard: int, quotas: np.ndarray, config: MixConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return each source's slot count in all preceding shards and in ``shard`` itself.

    Bisects the shard range until one shard remains. At each step, a multinomial draw seeded by the range
    allocates slots to the left half. Shards can thus be computed independently and still sum to the quotas.
    """
    low = 0
    high = math.ceil(int(quotas.sum()) / config.shard_blocks)
    offsets, counts = np.zeros_like(quotas), quotas
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([config.seed, low, high])
        left_counts = np.zeros_like(counts)
        while n_unfilled := (middle - low) * config.shard_blocks - left_counts.sum():
            remaining = counts - left_counts
            left_counts += np.minimum(
                rng.multinomial(n_unfilled, remaining / remaining.sum()), remaining
            )
        if shard < middle:
            high, counts = middle, left_counts
        else:
            low = middle
            offsets = offsets + left_counts
            counts = counts - left_counts
    return offsets, counts


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed pseudorandom permutation of ``range(size)``.

    Uses a Feistel network with cycle walking. Indices that are already out of range are returned unchanged.
    """
    values = indices.astype(np.uint64)
    limits = sizes.astype(np.uint64)
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    pending = np.flatnonzero(values < limits)
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = values[pending] >> bits
        right = values[pending] & mask
        for step in range(4):
            left, right = right, left ^ (
                splitmix64_mix(splitmix64_mix(keys[pending] + np.uint64(step)) + right)
                & mask
            )
        values[pending] = (left << bits) | right
        pending = pending[values[pending] >= limits[pending]]
    return values.astype(np.int64)


def _collect_source_sizes(doc_sizes: DataFrame) -> tuple[list[str | None], list[int]]:
    totals = dict(
        doc_sizes.groupBy("source").agg(F.sum("size")).limit(MAX_SOURCES + 1).collect()
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"A mix weighs at most {MAX_SOURCES} sources; group them into fewer."
        )
    names = sorted(totals, key=lambda name: (name is None, name))
    return names, [totals[name] for name in names]


def _assign_slots(
    spark: SparkSession,
    source_sizes: list[int],
    target_words: list[int],
    config: MixConfig,
) -> DataFrame:
    """Assign a block to each slot of each shard, along with the number of words to take from that block."""
    block_size = config.block_words
    sizes = np.array(source_sizes, np.int64)
    targets = np.array(target_words, np.int64)
    blocks_per_epoch = -(-sizes // block_size)
    full_epochs, remainder = np.divmod(targets, np.maximum(sizes, 1))
    quotas = full_epochs * blocks_per_epoch - (-remainder // block_size)

    def build_shard_slots(shard: int) -> pa.RecordBatch:
        offsets, counts = compute_shard_counts(shard, quotas, config)
        source = np.repeat(np.arange(len(counts)), counts)
        source_slot = (
            offsets[source]
            + np.arange(len(source))
            - (np.cumsum(counts) - counts)[source]
        )
        epoch, index = np.divmod(source_slot, blocks_per_epoch[source])
        keys = combine_hashes(
            part.astype(np.uint64)
            for part in (np.full_like(source, config.seed), source, epoch)
        )
        # Only full blocks are permuted. The partial block stays last in each epoch, so the index gives the word offset.
        words_left = (
            np.minimum(sizes[source], targets[source] - epoch * sizes[source])
            - index * block_size
        )
        columns = {
            "shard": np.full_like(source, shard),
            "slot": np.random.default_rng([config.seed, shard]).permutation(
                len(source)
            ),
            "source_index": source,
            "epoch": epoch,
            "block": permute(index, sizes[source] // block_size, keys),
            "n_words": np.minimum(words_left, block_size),
        }
        return pa.record_batch(columns)

    def generate_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(build_shard_slots, batch["id"].to_pylist())

    shards = spark.range(math.ceil(int(quotas.sum()) / config.shard_blocks))
    return shards.mapInArrow(
        generate_slots,
        "shard long, slot long, source_index long, epoch long, block long, n_words long",
    )


def _split_keeping_whitespace(text: Column) -> Column:
    """Split text into words with their trailing whitespace, so that chunks preserve line breaks."""
    return extract_matches(text, rf"{WORD}\s*")


def _join_word_slice(words: Column, offset: Column, count: Column) -> Column:
    joined = F.concat_ws(
        "", F.slice(words, (offset + 1).cast("int"), count.cast("int"))
    )
    return F.rtrim(joined, F.lit(" \t\n\v\f\r"))
