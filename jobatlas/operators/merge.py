"""Merge accepted hits into postings.

A new posting takes its fields from a single hit: the last one in the first search that found it.
An existing posting keeps its fields. Both record every title and location that found them, in
first-seen order. Hits are combined using aggregations, so postings with many hits are partially
aggregated before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobatlas.operators.paging import SEARCH

# The columns that identify a hit, and the posting attributes it carries.
HIT_PLACE = ("jobkey", *SEARCH, "result_start", "pos")
HIT_FIELDS = (
    "jobtitle",
    "url",
    "post_date",
    "latitude",
    "longitude",
    "company",
    "snippet",
)
# The hit's remaining attributes, available only if its response was fully parsed.
EXTRA_FIELD = "extra_json"

# Maps each provenance list of a posting to its source search column.
LISTS = {"search_title": "title", "search_location": "loc"}


def deduplicate_hits(hits: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Deduplicate hits by ``jobkey`` and any ``per`` columns, keeping the last hit of the first search."""
    value_cols = [name for name in hits.columns if name not in ("jobkey", *per)]
    deduplicated = hits.groupBy("jobkey", *per).agg(
        F.min_by(F.struct(*value_cols), F.struct(*_dedup_order())).alias("hit")
    )
    return deduplicated.select("jobkey", *per, "hit.*")


def build_new_postings(hits: DataFrame, postings: DataFrame) -> DataFrame:
    """Build pending postings for new job keys, each listing only the first search that found it."""
    return (
        deduplicate_hits(hits.select(*HIT_PLACE, "response_id", *HIT_FIELDS))
        .join(postings, "jobkey", "left_anti")
        .select(
            "jobkey",
            "response_id",
            "pos",
            *HIT_FIELDS,
            *(F.array(source).alias(name) for name, source in LISTS.items()),
            F.lit(False).alias("finished_processing"),
        )
    )


def count_new_postings_per_location(hits: DataFrame, postings: DataFrame) -> DataFrame:
    """Count new postings per run and location, attributing each to the first search that found it."""
    first_searches = hits.groupBy("jobkey").agg(
        F.min(F.struct(*SEARCH)).alias("found_by")
    )
    return count_by_source_search(first_searches.join(postings, "jobkey", "left_anti"))


def count_by_source_search(postings: DataFrame) -> DataFrame:
    """Count the rows that have a ``found_by`` search, per run and location."""
    attributed = postings.filter(F.col("found_by").isNotNull())
    return attributed.groupBy("found_by.run_id", "found_by.loc").agg(
        F.count("*").alias("n_new")
    )


def aggregate_hits_by_posting(
    hits: DataFrame, fields: Sequence[str] = HIT_FIELDS
) -> DataFrame:
    """Aggregate per posting: the ``fields`` of its deduplicated ``hit``, ``n_hits`` and the ``searches`` that found it.

    Searches are sorted, and only the first for each title and the first for each location are kept. The
    array size is therefore bounded by the two provenance lists, regardless of the number of hits.
    """
    # Each hit is grouped twice, by title and by location. Only the title copy is counted and carries the fields.
    by_title = F.col("by_title")
    sortable_hit = F.struct(
        *_dedup_order(), F.when(by_title, F.struct(*fields)).alias("hit")
    )
    earliest = (
        hits.withColumn("by_title", F.explode(F.array(F.lit(True), F.lit(False))))
        .groupBy(
            "jobkey",
            "by_title",
            F.when(by_title, F.col("title")).otherwise(F.col("loc")),
        )
        .agg(F.min(sortable_hit).alias("first"), F.count_if(by_title).alias("n"))
    )
    return earliest.groupBy("jobkey").agg(
        F.min(F.when(by_title, F.col("first")))["hit"].alias("hit"),
        F.sort_array(F.collect_set("first.search")).alias("searches"),
        F.sum("n").alias("n_hits"),
    )


def build_posting_upserts(hits: DataFrame, postings: DataFrame) -> DataFrame:
    """Build the rows to upsert: new postings with their ``found_by`` search, and existing ones with new provenance."""
    is_new = F.col("finished_processing").isNull()
    fields = [name for name in (*HIT_FIELDS, EXTRA_FIELD) if name in hits.columns]
    joined = _with_additions(
        aggregate_hits_by_posting(hits, fields).join(postings, "jobkey", "left")
    )
    return (
        joined.filter(F.size("title_additions") + F.size("loc_additions") > 0)
        .withColumns(
            {
                **{
                    name: F.when(is_new, F.col(f"hit.{name}")).otherwise(F.col(name))
                    for name in fields
                },
                **_merged_list_columns(),
                "found_by": F.when(is_new, F.get("searches", 0)),
                "finished_processing": F.coalesce("finished_processing", F.lit(False)),
            }
        )
        .select(*postings.columns, "found_by")
    )


def last_merged(postings: DataFrame) -> DataFrame:
    """Return the latest version of each posting. Every merge appends to a list, so the latest has the most entries."""
    window = Window.partitionBy("jobkey").orderBy(
        F.expr("size(search_title) + size(search_location)").desc()
    )
    return (
        postings.withColumn("age", F.row_number().over(window))
        .filter("age = 1")
        .drop("age")
    )


def merge_provenance(hits: DataFrame, postings: DataFrame) -> DataFrame:
    """Return the merged provenance lists of each existing posting with hits, and the number of entries added."""
    per_search = hits.groupBy("jobkey", *SEARCH).agg(
        *(F.max(name).alias(name) for name in ("result_start", "pos"))
    )
    joined = aggregate_hits_by_posting(per_search, ["jobkey"]).join(postings, "jobkey")
    return (
        _with_additions(joined)
        .withColumns(_merged_list_columns())
        .select(
            "jobkey",
            *LISTS,
            F.size("title_additions").alias("titles_added"),
            F.size("loc_additions").alias("locations_added"),
            F.col("n_hits").alias("n_searches"),
        )
    )


def with_lists_as_text(postings: DataFrame, separator: str = "|") -> DataFrame:
    """Convert the provenance lists to delimited strings for consumers that do not support arrays."""
    return postings.withColumns({name: F.array_join(name, separator) for name in LISTS})


def _dedup_order() -> list[Column]:
    """Return ascending sort keys that rank hits by earliest search, then by last page and position."""
    return [
        F.struct(*SEARCH).alias("search"),
        (-F.col("result_start")).alias("page"),
        (-F.col("pos")).alias("pos"),
    ]


def _array_or_empty(name: str) -> Column:
    return F.coalesce(name, F.array())


def _with_additions(joined: DataFrame) -> DataFrame:
    return joined.withColumns(
        {
            f"{source}_additions": F.array_except(
                f"searches.{source}", _array_or_empty(name)
            )
            for name, source in LISTS.items()
        }
    )


def _merged_list_columns() -> dict[str, Column]:
    # Use concat rather than array_union to preserve duplicates and nulls in the existing list.
    return {
        name: F.concat(_array_or_empty(name), f"{source}_additions")
        for name, source in LISTS.items()
    }
