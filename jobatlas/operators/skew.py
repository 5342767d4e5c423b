"""Skew-resistant joins, top-k selection and running aggregates."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobatlas.sources.scratch import materialize

# A join key with more rows than this is split into salt buckets of about this size.
ROWS_PER_SLICE = 100_000

# Caps the broadcast list of hot keys. Any key beyond the cap holds under 0.01% of the rows.
MAX_HOT_KEYS = 10_000

# Maximum number of 64-bit words, one per row, that ``bloom_prefilter`` broadcasts.
FILTER_WORDS = 1 << 20

# Up to this many keys, the false positive rate of ``bloom_prefilter`` stays below 10%.
FILTER_CAPACITY = 10 * FILTER_WORDS

TOP_K_SLICES = 256


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    counted_on: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join, salting the hot keys of ``df``.

    A lookup within Spark's broadcast threshold is simply broadcast. Otherwise, the rows of a hot key
    are salted with a hash of the ``spread_by`` columns, and its lookup rows are replicated for every
    salt value; other keys are joined as usual. Key frequencies come from ``df``. Pass ``counted_on``
    to use another DataFrame that has the same hot keys and is cheaper to compute.
    """
    if is_broadcastable(lookup):
        return df.join(F.broadcast(lookup), list(on), how)
    key_hash = F.xxhash64(*on)
    hot_keys = F.broadcast(
        (df if counted_on is None else counted_on)
        .groupBy(key_hash.alias("_key"))
        .agg(F.ceil(F.count("*") / ROWS_PER_SLICE).alias("_slices"))
        .filter("_slices > 1")
        .orderBy(F.desc("_slices"), "_key")
        .limit(MAX_HOT_KEYS)
    )
    n_buckets = F.coalesce("_slices", F.lit(1))

    def with_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        joined = input_df.withColumn("_key", key_hash).join(hot_keys, "_key", "left")
        return joined.withColumn("_salt", salt).drop("_key", "_slices")

    salted_df = with_salt(df, F.pmod(F.xxhash64(*spread_by), n_buckets))
    replicated_lookup = with_salt(
        lookup, F.explode(F.sequence(F.lit(0), n_buckets - 1))
    )
    return salted_df.join(replicated_lookup, [*on, "_salt"], how).drop("_salt")


def is_broadcastable(df: DataFrame) -> bool:
    """Check whether Spark's size estimate for ``df`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    plan = df._jdf.queryExecution().optimizedPlan()
    return int(plan.stats().sizeInBytes()) <= plan.conf().autoBroadcastJoinThreshold()


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, *key: str, how: str = "left_semi"
) -> DataFrame:
    """Drop most rows whose ``key`` is not in ``keys_df``, without shuffling ``df``.

    This is a bounded-size Bloom filter and should be followed by an exact join. It has no false
    negatives, but its false positive rate keeps rising beyond ``FILTER_CAPACITY`` keys.
    With ``how="left_anti"``, return the dropped rows instead, whose keys are definitely not in ``keys_df``.
    """
    # The low bits of a single hash select a filter word, and the high bits select two bits in that word.
    hash_sql = f"xxhash64({', '.join(key)})"
    word_index = F.expr(f"pmod({hash_sql}, {FILTER_WORDS})")
    bitmask = F.expr(
        f"(1L << int({hash_sql} >>> 58)) | (1L << int(({hash_sql} >>> 52) & 63))"
    )
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, how)


def prefilter_if_large(df: DataFrame, keys_df: DataFrame, *key: str) -> DataFrame:
    """Apply ``bloom_prefilter`` to reduce a shuffle, unless ``df`` is small enough that joining it is cheaper."""
    return df if is_broadcastable(df) else bloom_prefilter(df, keys_df, *key)


def anti_join(df: DataFrame, excluded: DataFrame, key: str) -> DataFrame:
    """Anti-join wide rows, shuffling only candidate matches as long as the excluded keys fit the Bloom filter."""
    excluded = materialize(excluded.select(key).distinct())
    return _apply_to_candidate_rows(
        df,
        excluded,
        key,
        lambda candidates: candidates.join(excluded, key, "left_anti"),
    )


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per ``key``.

    Intended for wide rows with few duplicates: a scan of the key column determines which rows to shuffle.
    """
    duplicate_keys = materialize(df.groupBy(key).count().filter("count > 1"))
    return _apply_to_candidate_rows(
        df, duplicate_keys, key, lambda candidates: candidates.dropDuplicates([key])
    )


def _apply_to_candidate_rows(
    df: DataFrame,
    keys_df: DataFrame,
    key: str,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to as few rows as possible. It must not affect rows whose key is not in ``keys_df``."""
    n_keys = keys_df.count()
    if n_keys > FILTER_CAPACITY:
        return transform(df)
    if n_keys == 0:
        return df
    return bloom_prefilter(df, keys_df, key, how="left_anti").unionByName(
        transform(bloom_prefilter(df, keys_df, key))
    )


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, ranked from 1 in ``place``. ``order`` must have no ties.

    Each partition shuffles only its local top ``k`` per group. These are first merged in a fixed number
    of buckets, so the final task's input is bounded regardless of the partition count.
    """
    df = df.withColumn("_slice", F.spark_partition_id() % TOP_K_SLICES)
    for partition_cols in ([*keys, "_slice"], keys):
        rank = F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
        df = df.withColumn("place", rank).filter(F.col("place") <= k)
    return df.drop("_slice")


def with_preceding_aggregate(
    df: DataFrame,
    name: str,
    agg_func: Callable[[str], Column],
    value: Column,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Add column ``name`` with ``agg_func`` (``F.sum`` or ``F.max``) of ``value`` over the group's preceding rows.

    A plain window would sort each group in a single task. Instead, rows are range-partitioned evenly,
    regardless of group boundaries. Only the last group of a partition can continue into the next, so
    one carry-over row per partition connects them. ``order`` must have no ties within a group.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order).withColumns(
            {"_range": F.spark_partition_id(), "_value": value}
        )
    )
    partial_aggs = partitioned.groupBy("_range", *keys).agg(
        agg_func("_value").alias("_value")
    )
    last_groups = partial_aggs.groupBy("_range").agg(
        F.max(F.struct(*keys, "_value")).alias("last")
    )
    carry_rows = last_groups.select("_range", "last.*").select(
        *keys,
        agg_func("_value")
        .over(Window.partitionBy(*keys).orderBy("_range"))
        .alias("_value"),
        (F.col("_range") + 1).alias("_range"),
        F.lit(True).alias("_carried"),
    )
    preceding_window = (
        Window.partitionBy("_range", *keys)
        .orderBy(F.desc_nulls_last("_carried"), *order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partitioned.unionByName(carry_rows, allowMissingColumns=True)
        .withColumn(name, agg_func("_value").over(preceding_window))
        .filter(F.col("_carried").isNull())
        .drop("_range", "_value", "_carried")
    )
