"""Incrementally maintain token totals by source, language and tokenizer version.

Each batch of changes is converted to signed entries: a negative entry retracts a document's previous counts,
and a positive entry adds its current counts. These deltas are added to the previous totals, so unchanged
documents are never reread. Entries and totals are committed atomically, once per batch ID.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobatlas.llm.tokenizer_files import TokenizerFile
from jobatlas.operators import skew
from jobatlas.sources import files
from jobatlas.sources.scratch import materialize, scratch_scope
from jobatlas.sources.tables import empty_table
from jobatlas.sources.versions import FULL, PART, VersionedFolder

GROUP_KEYS = ["tokenizer", "source", "lang"]
MEASURES = ["n_documents", "n_tokens", "n_bytes"]
TOTALS_SCHEMA = "tokenizer string, source string, lang string, n_documents long, n_tokens long, n_bytes long"
ENTRIES_SCHEMA = f"doc_id long, content long, {TOTALS_SCHEMA}"


class TokenLedger:
    """A crash-safe ledger of token counts stored at ``path``. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._commits = VersionedFolder(spark, path)

    def commit(
        self,
        batch_id: str,
        tokenizer: TokenizerFile,
        upserts: DataFrame | None = None,
        deletes: DataFrame | None = None,
    ) -> bool:
        """Apply a batch idempotently. Return True if applied, or False if ``batch_id`` was already committed.

        ``upserts`` (``doc_id``, ``text``, ``source``, ``lang``) are new or updated documents, tokenized in full.
        ``deletes`` (``doc_id``) are applied first; unknown IDs are ignored. Deleting or changing a document also
        removes it from other tokenizers' totals, but recounting it with a different tokenizer does not.

        Null or empty text counts as a document with zero tokens, and null is a valid source or language. Rows
        are deduplicated by ID, keeping the one with the most tokens and breaking ties by hash. Rows with a null ID
        are all counted but cannot be updated. An empty batch leaves the totals unchanged. Other columns are ignored.
        """
        tag = files.safe_folder_name(batch_id)
        if self._commits.find(tag):
            return False
        with scratch_scope(self._spark), self._commits.new_version(tag, PART) as folder:
            added = (
                empty_table(self._spark, ENTRIES_SCHEMA)
                if upserts is None
                else _build_count_entries(upserts, tokenizer)
            )
            changes = added.select("doc_id", "content")
            if deletes is not None:
                changes = changes.unionByName(
                    deletes.select(F.col("doc_id").cast("long")),
                    allowMissingColumns=True,
                )
            added.unionByName(
                self._retractions(changes, tokenizer.version)
            ).write.parquet(f"{folder}/entries")
            entries = self._spark.read.schema(TOTALS_SCHEMA).parquet(
                f"{folder}/entries"
            )
            _aggregate_net_totals(
                self.totals().unionByName(entries), GROUP_KEYS
            ).write.parquet(f"{folder}/totals")
        return True

    def totals(self) -> DataFrame:
        """Return document, token and byte counts by tokenizer version, source and language, omitting empty groups."""
        return self._read(
            TOTALS_SCHEMA,
            [f"{folder}/totals" for folder in [self._commits.latest()] if folder],
        )

    def rollups(self) -> DataFrame:
        """Return ``totals`` with subtotals per tokenizer version, flagged by ``all_sources`` and ``all_langs``."""
        groupings = [
            ["tokenizer", *dimensions]
            for dimensions in ([], ["source"], ["lang"], ["source", "lang"])
        ]
        flags = [
            (F.grouping(name) == 1).alias(f"all_{name}s") for name in ("source", "lang")
        ]
        return (
            self.totals()
            .groupingSets(groupings, *GROUP_KEYS)
            .agg(*flags, *(F.sum(name).alias(name) for name in MEASURES))
        )

    def entries(self) -> DataFrame:
        """Return the signed entries since the last ``compact``. Summing them by document gives its current counts."""
        return self._read(
            ENTRIES_SCHEMA,
            [f"{commit.path}/entries" for commit in self._commits.current()],
        )

    def compact(self) -> None:
        """Replace the entries with their net sums so later batches read less data. Committed batch IDs are retained."""
        with self._commits.new_version(kind=FULL) as folder:
            _aggregate_net_totals(
                self.entries(), ["doc_id", "content", *GROUP_KEYS]
            ).write.parquet(f"{folder}/entries")
            self.totals().write.parquet(f"{folder}/totals")

    def _retractions(self, changes: DataFrame, tokenizer_version: str) -> DataFrame:
        """Negate the existing counts of documents in ``changes``, except other tokenizers' counts of the same content."""
        prior_entries = skew.bloom_prefilter(self.entries(), changes, "doc_id")
        current_counts = _aggregate_net_totals(
            prior_entries, ["doc_id", "content", *GROUP_KEYS]
        ).alias("old")
        is_stale = (F.col("tokenizer") == tokenizer_version) | ~F.col(
            "old.content"
        ).eqNullSafe(F.col("new.content"))
        same_document = F.col("old.doc_id") == F.col("new.doc_id")
        retracted = current_counts.join(
            changes.distinct().alias("new"), same_document & is_stale, "left_semi"
        )
        return retracted.withColumns({name: -F.col(name) for name in MEASURES})

    def _read(self, schema: str, paths: list[str]) -> DataFrame:
        return (
            self._spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_table(self._spark, schema)
        )


def _build_count_entries(documents: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Build a positive entry for each document. Tokens are counted map-side to avoid shuffling the text."""
    source = F.col("source").cast("string")
    lang = F.col("lang").cast("string")
    entry = F.struct(
        tokenizer.count("text").alias("n_tokens"),
        F.xxhash64(*map(F.xxhash64, ("text", source, lang))).alias("content"),
        source.alias("source"),
        lang.alias("lang"),
        F.coalesce(F.octet_length("text"), F.lit(0)).alias("n_bytes"),
    )
    has_null_id = F.col("doc_id").isNull()
    n_documents = F.when(has_null_id, F.col("rows")).otherwise(1)
    return materialize(
        documents.select(F.col("doc_id").cast("long"), entry.alias("entry"))
        .groupBy("doc_id", F.when(has_null_id, F.col("entry.content")))
        .agg(F.max("entry").alias("entry"), F.count("*").alias("rows"))
        .select(
            "doc_id",
            F.lit(tokenizer.version).alias("tokenizer"),
            n_documents.alias("n_documents"),
            "entry.*",
        )
        .withColumns(
            {
                name: F.col(name) * F.col("n_documents")
                for name in ("n_tokens", "n_bytes")
            }
        )
    )


def _aggregate_net_totals(entries: DataFrame, keys: list[str]) -> DataFrame:
    return (
        entries.groupBy(keys)
        .agg(*(F.sum(name).alias(name) for name in MEASURES))
        .filter("n_documents != 0")
    )
