"""Select the postings for a report and assign them to metros."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobatlas import defaults
from jobatlas.functions.geo import nan_to_null
from jobatlas.functions.text import distinct_values
from jobatlas.operators.nearest import (
    legacy_choice,
    with_centres_in_range,
    with_nearest,
)


class NoFinishedPostingsError(LookupError):
    """Raised when a report is requested for a search title that has no finished postings."""


def filter_finished(postings: DataFrame) -> DataFrame:
    return postings.filter("finished_processing")


def filter_labelled(postings: DataFrame) -> DataFrame:
    return filter_finished(postings).filter(F.col("degree_classification").isNotNull())


def filter_finished_for_title(postings: DataFrame, title: str) -> DataFrame:
    return filter_finished(postings).filter(F.array_contains("search_title", title))


def require_finished_postings(postings: DataFrame, title: str) -> None:
    """Raise ``NoFinishedPostingsError`` unless the title has a finished posting, relevant or not."""
    if filter_finished_for_title(postings, title).isEmpty():
        raise NoFinishedPostingsError(
            f"No finished posting was found under {title!r}. Run the scrape task first."
        )


def matches_title_filter(
    title: Column, filters: Mapping[str, str] = defaults.JOB_TITLE_FILTERS
) -> Column:
    """Check whether ``jobtitle`` matches the search title's regex. A search title without one matches everything."""
    is_match = F.lit(True)
    for search_title, pattern in filters.items():
        is_match = F.when(
            title == search_title, F.col("jobtitle").rlike(pattern)
        ).otherwise(is_match)
    return is_match


def relevant_titles(filters: Mapping[str, str] = defaults.JOB_TITLE_FILTERS) -> Column:
    """Return the distinct search titles for which a posting is relevant."""
    return F.filter(
        distinct_values("search_title"),
        lambda title: matches_title_filter(title, filters),
    )


def select_candidates(postings: DataFrame, title: str | None = None) -> DataFrame:
    """Return the labelled postings for ``title``, or one row per labelled posting and search title if it is None."""
    if title is None:
        with_title = postings.withColumn(
            "title", F.explode(distinct_values("search_title"))
        )
    else:
        with_title = filter_finished_for_title(postings, title).withColumn(
            "title", F.lit(title)
        )
    return filter_labelled(with_title).withColumns(
        {name: nan_to_null(name) for name in ("latitude", "longitude")}
    )


def select_relevant_postings(
    postings: DataFrame,
    title: str | None = None,
    filters: Mapping[str, str] = defaults.JOB_TITLE_FILTERS,
) -> DataFrame:
    """Return the rows from ``select_candidates`` that match their search title's filter."""
    return select_candidates(postings, title).filter(
        matches_title_filter(F.col("title"), filters)
    )


def with_closest_city(
    postings: DataFrame,
    metros: DataFrame,
    radius: float = defaults.RADIUS,
    legacy_zero_distance: bool = False,
) -> DataFrame:
    """Add ``closest_city`` and ``distance``, which are 'others' and null when no metro is in range."""
    if legacy_zero_distance:
        closest_metro = legacy_choice(F.col("in_range"))
        located_postings = with_centres_in_range(postings, metros, radius).withColumns(
            {
                "distance": closest_metro["distance"],
                "closest_city": closest_metro["city"],
            }
        )
    else:
        located_postings = with_nearest(postings, metros, radius)
    return located_postings.drop("in_range", "ord").fillna(
        {"closest_city": defaults.OTHERS}
    )


def filter_inside_metros(located_postings: DataFrame) -> DataFrame:
    return located_postings.filter(F.col("distance").isNotNull())


def filter_outside_metros(located_postings: DataFrame) -> DataFrame:
    return located_postings.filter(F.col("distance").isNull())
