"""Near-duplicate detection using MinHash LSH with tensored banding.

1. Deduplicate documents with identical shingle sets.
2. Bucket the rest by pairs of half keys. Compare each document with a single pivot, the most central
   document it shares a bucket with, which resolves a cluster of near-duplicates in linear time.
3. Where a bucket still spans several components, an exact prefix filter finds the documents that could
   connect them and prunes those that only share a passage. Compare the rest in tiles of bounded size.

This preserves connectivity within every bucket without capping bucket sizes or enumerating all pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobatlas.llm.batches import arrow_map
from jobatlas.llm.frames import pack_rows, unpack_rows, exclude_keys
from jobatlas.llm.minhash import SimilarityConfig, TensoredTables
from jobatlas.operators import skew
from jobatlas.operators.components import with_component
from jobatlas.sources.scratch import materialize

# Approximate number of shingles per block. Each tile compares two blocks.
BLOCK_SHINGLES = 100_000

SKETCH = pa.struct(
    {"n_shingles": pa.int64(), "digest": pa.binary(), "half_keys": pa.list_(pa.int64())}
)


def near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    miss_rate: float = 1e-4,
    half_hashes: int = 3,
) -> DataFrame:
    """Return ``n_shingles``, ``component_id``, ``kept`` and ``n_rows`` (input row count) for each ``doc_id``.

    ``component_id`` is the smallest id in a connected component of similar texts, and that document is
    ``kept``. Every edge is verified on the full shingle sets of the untruncated texts. The false negative
    probability is at most ``miss_rate`` at the threshold, and much lower for more similar pairs.

    Null, empty and blank texts never match. Rows with the same id are treated as one document, represented
    by the text with the smallest hash. Rows with a null id cannot be identified and are excluded. Empty
    input produces an empty result. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    lsh_tables = TensoredTables(float(similarity.threshold), miss_rate, half_hashes)
    texts = documents.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("text_hash"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    )
    sketches = materialize(_compute_sketches(texts, similarity, lsh_tables))
    unique_docs = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("digest", "half_keys")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.min_by("text_hash", "doc_id").alias("text_hash"),
        )
    )
    candidates = materialize(_find_lsh_candidates(unique_docs, lsh_tables.side))
    candidate_texts = materialize(_get_candidate_texts(candidates, unique_docs, texts))
    pivot_components = materialize(
        with_component(
            candidate_texts.select("doc_id"),
            "doc_id",
            _find_pivot_edges(candidates, candidate_texts, similarity),
        )
    )
    unresolved = materialize(
        candidate_texts.join(
            _find_unresolved_documents(candidates, pivot_components), "doc_id"
        )
    )
    tile_edges = _find_edges_in_tiles(
        materialize(_assign_comparison_groups(unresolved, similarity)),
        unresolved,
        similarity,
    )
    components = with_component(
        unique_docs.select("doc_id", "digest"),
        "doc_id",
        pivot_components.union(tile_edges),
    )
    component_id = F.coalesce("component", "doc_id")
    return skew.salted_join(
        sketches, components.drop("doc_id"), ["digest"], ["doc_id"], "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == F.col("doc_id")).alias("kept"),
        "n_rows",
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each ``near_duplicates`` component, preserving all columns.

    If that id is duplicated, one row with its representative text is kept. All rows with a null id are kept.
    """
    duplicates = materialize(
        near_duplicates(documents, similarity).filter("not kept or n_rows > 1")
    )
    doc_id = F.col("doc_id").cast("long")
    unique_rows = exclude_keys(documents, doc_id, duplicates.select("doc_id"))
    repeated_ids = duplicates.filter("kept").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_rows
    rows = pack_rows(
        documents,
        doc_id,
        F.struct(F.xxhash64("text"), F.to_json(F.struct("*"))).alias("order"),
    )
    rows = (
        skew.bloom_prefilter(rows, repeated_ids, "doc_id")
        .groupBy("doc_id")
        .agg(F.min_by("row", "order").alias("row"))
    )
    return unique_rows.union(
        unpack_rows(rows.join(repeated_ids, "doc_id", "left_semi"))
    )


def _compute_sketches(
    texts: DataFrame, similarity: SimilarityConfig, lsh_tables: TensoredTables
) -> DataFrame:
    """Compute the shingle count, a 128-bit digest of the shingle set, and the half keys for each id."""

    def compute_sketch(text: bytes) -> tuple:
        hashes = similarity.hashes(text)
        half_keys = lsh_tables.half_keys(hashes).view(np.int64) if len(hashes) else None
        return len(hashes), xxhash.xxh3_128_digest(hashes.tobytes()), half_keys

    return (
        texts.select(
            "doc_id",
            "text_hash",
            arrow_map(compute_sketch, SKETCH)("text").alias("sketch"),
        )
        .groupBy("doc_id")
        .agg(
            F.min(F.struct("text_hash", "sketch")).alias("chosen"),
            F.count("*").alias("n_rows"),
        )
        .select("doc_id", "n_rows", "chosen.text_hash", "chosen.sketch.*")
    )


def _find_lsh_candidates(unique_docs: DataFrame, keys_per_side: int) -> DataFrame:
    """Pair each document with the ``pivot`` (possibly itself) and pivot ``rank`` of every bucket it shares.

    Bucket keys can only match if both halves do, so unique half keys are dropped before pairing. The pivot
    is the member with the most frequent half keys, which makes it the most central in its cluster.
    """
    half_keys = unique_docs.select(
        "doc_id", F.posexplode("half_keys").alias("place", "half")
    )
    shared_halves = materialize(half_keys.groupBy("half").count().filter("count > 1"))
    tie_break = F.pmod(F.hash("doc_id"), F.lit(1 << 30)) / (1 << 30)
    buckets = (
        materialize(
            skew.salted_join(
                skew.bloom_prefilter(half_keys, shared_halves, "half"),
                shared_halves,
                ["half"],
                ["doc_id"],
            )
            .groupBy("doc_id")
            .agg(
                F.collect_list(
                    F.when(F.col("place") < keys_per_side, F.col("half"))
                ).alias("left"),
                F.collect_list(
                    F.when(F.col("place") >= keys_per_side, F.col("half"))
                ).alias("right"),
                (F.sum("count") + tie_break).alias("rank"),
            )
        )
        .withColumn("left", F.explode("left"))
        .withColumn("right", F.explode("right"))
        .select("doc_id", "rank", F.xxhash64("left", "right").alias("key"))
    )
    # Spark's size estimate ignores rows added by explode. Materialize so the broadcast decision uses the actual size.
    pivots = materialize(
        buckets.groupBy("key")
        .agg(
            F.max_by("doc_id", "rank").alias("pivot"),
            F.max("rank").alias("rank"),
            F.count("*").alias("members"),
        )
        .filter("members > 1")
    )
    return (
        skew.salted_join(buckets.drop("rank"), pivots, ["key"], ["doc_id"])
        .select("doc_id", "pivot", "rank")
        .distinct()
    )


def _get_candidate_texts(
    candidates: DataFrame, unique_docs: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return the ``text`` of each document that shares a bucket. No other texts are needed downstream."""
    join_keys = ["doc_id", "text_hash"]
    doc_keys = materialize(
        unique_docs.select(join_keys).join(candidates, "doc_id", "left_semi")
    )
    return (
        skew.bloom_prefilter(texts, doc_keys, "doc_id")
        .dropDuplicates(join_keys)
        .join(doc_keys, join_keys)
        .drop("text_hash")
    )


def _find_pivot_edges(
    candidates: DataFrame, candidate_texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return an edge from each document to its highest-ranked pivot if the pair meets the similarity threshold."""
    pairs = (
        candidates.groupBy("doc_id")
        .agg(F.max_by("pivot", "rank").alias("pivot"))
        .filter("doc_id != pivot")
    )
    pivots = candidate_texts.select(
        F.col("doc_id").alias("pivot"), F.col("text").alias("pivot_text")
    )
    return (
        skew.salted_join(
            pairs.join(candidate_texts, "doc_id"),
            pivots,
            ["pivot"],
            ["doc_id"],
            counted_on=pairs,
        )
        .filter(arrow_map(similarity.alike, pa.bool_())("text", "pivot_text"))
        .select("doc_id", "pivot")
    )


def _find_unresolved_documents(
    candidates: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the documents, with their ``component``, of every pivot whose buckets span multiple components."""
    assignments = candidates.join(components, "doc_id")
    mixed_pivots = (
        assignments.groupBy("pivot")
        .agg((F.min("component") < F.max("component")).alias("mixed"))
        .filter("mixed")
    )
    unresolved = skew.salted_join(
        assignments, mixed_pivots, ["pivot"], ["doc_id"], counted_on=candidates
    )
    return unresolved.select("doc_id", "component").distinct()


def _assign_comparison_groups(
    unresolved: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign comparison groups (``meeting``) so that any two similar documents in different components share one.

    Uses prefix filtering: such a pair shares at least ``min_overlap`` shingles, all of which occur in multiple
    components. With cross-component shingles sorted rarest first, the first shared one precedes the last
    ``min_overlap - 1`` of either document. A shingle's group is the smallest id of any component containing
    it, so the many shingles of a cluster map to only a few groups.
    """
    hash_shingles = arrow_map(
        lambda text: similarity.hashes(text).view(np.int64), pa.list_(pa.int64())
    )
    shingles = (
        unresolved.select("doc_id", "component", hash_shingles("text").alias("shingle"))
        .withColumn("size", F.size("shingle").cast("long"))
        .withColumn("shingle", F.explode_outer("shingle"))
    )
    shared_shingles = materialize(
        shingles.groupBy("shingle")
        .agg(
            F.count("*").alias("frequency"),
            F.min("component").alias("meeting"),
            F.max("component").alias("last"),
        )
        .filter("meeting < last")
        .drop("last")
    )
    numerator, denominator = similarity.threshold.as_integer_ratio()
    min_overlap = F.expr(f"(size * {numerator} + {denominator - 1}) div {denominator}")
    prefix = F.slice("ordered", 1, (F.size("ordered") - min_overlap + 1).cast("int"))
    return (
        skew.salted_join(
            skew.bloom_prefilter(shingles, shared_shingles, "shingle"),
            shared_shingles,
            ["shingle"],
            ["doc_id"],
        )
        .groupBy("doc_id", "component", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("frequency", "meeting"))).alias(
                "ordered"
            )
        )
        .filter(F.size("ordered") >= min_overlap)
        .select(
            "doc_id",
            "component",
            "size",
            F.explode(F.array_distinct(prefix["meeting"])).alias("meeting"),
        )
    )


def _find_edges_in_tiles(
    comparison_groups: DataFrame, unresolved: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find edges between components by splitting each comparison group into blocks and comparing them pairwise.

    A group's largest component gets dedicated blocks, numbered last, which are never compared with each other.
    """
    block_counts = (
        comparison_groups.groupBy("meeting", "component")
        .agg(F.sum("size").alias("size"))
        .groupBy("meeting")
        .agg(
            F.max(F.struct("size", "component"))["component"].alias("largest"),
            F.ceil(F.max("size") / BLOCK_SHINGLES).alias("own_blocks"),
            F.ceil((F.sum("size") - F.max("size")) / BLOCK_SHINGLES).alias(
                "other_blocks"
            ),
        )
        .filter("other_blocks > 0")
    )
    in_largest = F.col("component") == F.col("largest")
    id_hash = F.xxhash64("doc_id")
    n_largest = F.col("own_blocks")
    n_other = F.col("other_blocks")
    return (
        skew.salted_join(comparison_groups, block_counts, ["meeting"], ["doc_id"])
        .join(unresolved.select("doc_id", "text"), "doc_id")
        .withColumn(
            "block",
            F.when(in_largest, n_other + F.pmod(id_hash, n_largest)).otherwise(
                F.pmod(id_hash, n_other)
            ),
        )
        .withColumn(
            "facing",
            F.explode(
                F.sequence(
                    F.lit(0),
                    F.when(in_largest, n_other).otherwise(n_other + n_largest) - 1,
                )
            ),
        )
        .filter("block != facing")
        .select(
            "meeting",
            F.sort_array(F.array("block", "facing")).cast("string").alias("tile"),
            "component",
            "text",
        )
        .groupBy("meeting", "tile")
        .applyInArrow(
            lambda tile: _find_spanning_edges(tile, similarity),
            "doc_id long, component long",
        )
    )


def _find_spanning_edges(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Merge the components of a tile that contain similar texts, returning at most one edge per component."""
    shingle_ids: dict[tuple, int] = {}
    shingle_sets = [
        np.array(
            [
                shingle_ids.setdefault(shingle, len(shingle_ids))
                for shingle in similarity.shingles(text)
            ]
        )
        for text in tile["text"].to_pylist()
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    all_shingles = np.concatenate(shingle_sets)
    offsets = np.cumsum(sizes) - sizes
    components, component_indices = np.unique(
        tile["component"].to_numpy(), return_inverse=True
    )
    roots = components.copy()
    shingle_mask = np.zeros(len(shingle_ids), np.int64)
    for index in np.flatnonzero(
        component_indices != np.bincount(component_indices).argmax()
    ):
        shingle_mask[shingle_sets[index]] = 1
        is_similar = similarity.reached(
            np.add.reduceat(shingle_mask[all_shingles], offsets), sizes + sizes[index]
        )
        shingle_mask[shingle_sets[index]] = 0
        matched_roots = np.unique(roots[component_indices[is_similar]])
        roots[np.isin(roots, matched_roots)] = matched_roots[0]
    is_merged = roots != components
    return pa.table({"doc_id": components[is_merged], "component": roots[is_merged]})
