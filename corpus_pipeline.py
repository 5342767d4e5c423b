"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact, mix.

Each stage takes a session, the previous stage's output, and the data directory. All stages except the last
preserve the input columns, regardless of their names. Every stage processes full texts without truncation
and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobatlas.llm.decontamination import decontaminate
from jobatlas.llm.near_duplicates import drop_near_duplicates
from jobatlas.llm.personal_data import redact
from jobatlas.llm.quality import filter_by_quality
from jobatlas.llm.queries import read, read_documents, build_standard_mix
from jobatlas.session import build_session
from jobatlas.sources.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by the quality rules, using thresholds calibrated per language on ``labels``.

    Null and empty texts are dropped. A null language uses the pooled thresholds. Thresholds are inclusive,
    and duplicate rows are either all kept or all dropped.
    """
    return filter_by_quality(docs, read(spark, sf_dir, "labels"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates (80% similarity on 5-word shingles), keeping the smallest id in each cluster.

    Rows that share an id are deduplicated to one. Null and empty texts are not clustered and are kept, as are
    rows with a null id.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which 13-grams from ``benchmark`` cover at least 5% of the words.

    Each row is evaluated independently, even if its id is duplicated or null. Null and empty texts are kept.
    """
    return decontaminate(docs, read(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` if present.

    All rows are kept, including duplicates. Null and empty texts are unchanged, and overlapping matches are merged.
    """
    redacted = redact(docs)
    return (
        redacted.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into blocks and assign the blocks to shards according to source weights.

    Returns one row per shard slot, with its ``text`` and ``doc_ids``. Null is treated as its own source,
    null and empty texts contribute nothing, and duplicate rows count once.
    """
    return build_standard_mix(docs).blocks()


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared checkpoint directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "data", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="new folder for the mix, which is divided by shard"
    )
    args = parser.parse_args()
    mix_df = run(build_session(), args.data)
    mix_df.repartition("shard").sortWithinPartitions("shard", "slot").write.parquet(
        args.output, partitionBy="shard"
    )


if __name__ == "__main__":
    main()
