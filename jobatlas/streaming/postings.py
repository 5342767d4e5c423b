"""Streams that maintain the postings table, which also serves as their state.

Runs must begin arriving in run order. All pages of a search are evaluated together, so each batch's pages
are stored, and a run that spans batches is completed when the rest arrive. Posting pages may be split
across files arbitrarily. There is no watermark: late and duplicate hits are still processed.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobatlas import defaults
from jobatlas.functions.dates import STANDARD_DATES, DateFormats
from jobatlas.operators import demand, pages, selection, skew
from jobatlas.plans.enrich import enrich_batch, enrich_from_labels
from jobatlas.plans.ingest import ingest_runs, has_merged_pages, find_pending_runs
from jobatlas.plans.workspace import Workspace
from jobatlas.sources.scratch import materialize
from jobatlas.streaming.runner import start_stream


def start_ingest(
    workspace: Workspace,
    search_pages: DataFrame,
    every: str | None = None,
    dates: DateFormats = STANDARD_DATES,
) -> StreamingQuery:
    """Merge each run's search pages into the postings table as they arrive."""
    return start_stream(
        workspace,
        "ingest",
        search_pages,
        partial(_ingest_batch, workspace, dates=dates),
        every,
    )


def start_enrich(
    workspace: Workspace, posting_pages: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Enrich pending postings as their pages arrive."""
    return start_stream(
        workspace, "enrich", posting_pages, partial(enrich_batch, workspace), every
    )


def start_scrape(
    workspace: Workspace,
    search_pages: DataFrame,
    posting_pages: DataFrame,
    every: str | None = None,
    dates: DateFormats = STANDARD_DATES,
) -> StreamingQuery:
    """Ingest and enrich in one stream, regardless of whether a posting or its page arrives first.

    Both inputs feed one query, so the postings table has a single writer. The label from each URL's
    first fetch is stored for postings that arrive later.
    """

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        batch_df = materialize(batch_df)
        labels_df = pages.get_first_fetch_per_url(
            batch_df.filter(F.col("fetch_id").isNotNull())
        )
        existing_labels_df = skew.prefilter_if_large(
            workspace.url_labels.read(), batch_df, "url"
        )
        workspace.url_labels.append(
            labels_df.join(existing_labels_df, "url", "left_anti"), tag
        )
        responses_df = batch_df.filter(F.col("response_id").isNotNull()).select(
            *search_pages.columns
        )
        hit_urls_df = _ingest_batch(workspace, responses_df, tag, dates).select(
            F.explode("results.url")
        )
        enrich_from_labels(
            workspace,
            workspace.url_labels.read(),
            batch_df.select("url").union(hit_urls_df),
            tag,
        )

    labelled_df = pages.with_label(posting_pages).select(
        "url", "fetch_id", "degree_classification"
    )
    combined_df = search_pages.unionByName(labelled_df, allowMissingColumns=True)
    return start_stream(workspace, "scrape", combined_df, write_batch, every)


def start_degree_demand(
    workspace: Workspace,
    posting_pages: DataFrame,
    metros: DataFrame,
    radius: float = defaults.RADIUS,
    every: str | None = None,
) -> StreamingQuery:
    """Enrich pending postings as their pages arrive, and maintain counts by title, city and label.

    Already enriched postings are counted once, when the stream first starts. Each micro-batch then
    adds only the postings it enriched.
    """

    def count_postings(postings_df: DataFrame, streamed: bool) -> DataFrame:
        counts_df = demand.degree_city_counts(
            selection.with_closest_city(
                selection.select_relevant_postings(postings_df), metros, radius
            )
        )
        return counts_df.withColumn(
            "n_streamed", F.col("count") * int(streamed)
        ).withColumnRenamed("count", "n_postings")

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        batch_counts_df = count_postings(
            enrich_batch(workspace, batch_df, tag), streamed=True
        )
        totals_df = (
            workspace.degree_demand.read()
            .unionByName(batch_counts_df)
            .groupBy("title", demand.CITY, demand.LABEL)
            .agg(*(F.sum(name).alias(name) for name in ("n_postings", "n_streamed")))
        )
        workspace.degree_demand.replace(totals_df, tag)

    workspace.degree_demand.replace(
        count_postings(workspace.postings.read(), streamed=False), "start"
    )
    return start_stream(workspace, "degree-demand", posting_pages, write_batch, every)


def _ingest_batch(
    workspace: Workspace, search_pages: DataFrame, tag: str, dates: DateFormats
) -> DataFrame:
    """Merge the runs present in a micro-batch and return all their pages, including those from earlier batches."""
    run_pages_df = workspace.streamed_pages.append(search_pages, tag)
    requests_df = run_pages_df.select(
        "run_id", F.lit("streamed").alias("request")
    ).distinct()
    run_ids = [row.run_id for row in requests_df.collect()]
    if any(has_merged_pages(workspace, run_id) for run_id in run_ids):
        run_pages_df = workspace.streamed_pages.read().filter(
            F.col("run_id").isin(run_ids)
        )
    ingest_runs(
        workspace,
        run_pages_df,
        find_pending_runs(workspace, run_pages_df, requests_df),
        dates=dates,
    )
    return run_pages_df
