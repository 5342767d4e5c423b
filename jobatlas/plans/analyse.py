"""The analyse task: build the count table, degree map and outside-metro map for one or all search titles."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobatlas import defaults
from jobatlas.functions.degrees import degree_color, degree_rank
from jobatlas.operators import demand, learned, maps, selection
from jobatlas.operators.classifier import Model
from jobatlas.operators.demand import CITY, LABEL
from jobatlas.plans.workspace import Workspace
from jobatlas.sources import files, schemas
from jobatlas.sources.scratch import materialize, scratch_scope

# Version tag for reports published for all titles at once.
ALL_TITLES = "all-titles"

# Takes postings with ``title`` and ``jobtitle`` columns and returns the relevant ones.
TopicFilter = Callable[[DataFrame], DataFrame]


def make_pattern_filter(
    patterns: Mapping[str, str] = defaults.JOB_TITLE_FILTERS,
) -> TopicFilter:
    """Build a filter that requires each job title to match its search title's regex, if there is one."""
    return lambda candidates: candidates.filter(
        selection.matches_title_filter(F.col("title"), patterns)
    )


def make_model_filter(model: Model | None) -> TopicFilter:
    """Build a filter that keeps the job titles the model classifies as relevant to their search title."""
    return lambda candidates: learned.filter_relevant(candidates, model)


def locate_postings(
    postings: DataFrame,
    metros: DataFrame,
    title: str | None = defaults.TITLE,
    radius: float = defaults.RADIUS,
    legacy_zero_distance: bool = False,
    topic_filter: TopicFilter = make_pattern_filter(),
) -> DataFrame:
    """Assign metros to the relevant postings of one title, or of all titles if ``title`` is None.

    Raise ``NoFinishedPostingsError`` if a title is given and has no finished postings.
    """
    if title is not None:
        selection.require_finished_postings(postings, title)
    candidates = selection.select_candidates(postings, title).select(
        "title", *maps.POINT_COLUMNS, "jobtitle"
    )
    return selection.with_closest_city(
        topic_filter(candidates), metros, radius, legacy_zero_distance
    )


def build_count_table(located: DataFrame) -> DataFrame:
    """Count one title's postings by required degree and metro, including 'others'."""
    return demand.degree_city_summary(located).select(
        LABEL, CITY, "count", "total", "city_rank", "degree_rank"
    )


def publish_reports(
    workspace: Workspace,
    title: str | None,
    located: DataFrame,
    include_others: bool = True,
) -> str:
    """Write the three reports for one or all titles from a single snapshot of the postings, and return their path.

    The previous reports are replaced atomically once all three are written. Each is partitioned by
    ``title_key``, the MD5 of the title, because titles may be long or differ only in case. The maps
    are also partitioned by label.
    """
    with scratch_scope(workspace.spark), workspace.folder("reports").new_version(
        _report_tag(title)
    ) as path:
        located = materialize(located)
        reports = {
            "bars": (
                demand.degree_city_summary(
                    located
                    if include_others
                    else selection.filter_inside_metros(located)
                ),
            ),
            "map": (maps.map_points(located, "title"), LABEL),
            "outside": (maps.outside_points(located, "title"), LABEL),
        }
        for name, (report, *partition_cols) in reports.items():
            keyed_report = report.withColumn("title_key", F.md5("title"))
            keyed_report.write.parquet(
                f"{path}/{name}", partitionBy=["title_key", *partition_cols]
            )
    return path


def read_reports(workspace: Workspace, title: str | None) -> dict[str, DataFrame]:
    """Read the latest reports published for ``title`` or for all titles, keyed by 'bars', 'map' and 'outside'."""
    versions = workspace.folder("reports").versions()
    path = next(
        (
            version.path
            for version in versions
            if version.tag in (_report_tag(title), ALL_TITLES)
        ),
        None,
    )
    if path is None:
        raise FileNotFoundError(
            f"There are no reports for {title!r}. Run the analyse task first."
        )

    def read_report(name: str, schema: str) -> DataFrame:
        report = workspace.spark.read.schema(
            f"{schema}, title string, title_key string"
        ).parquet(f"{path}/{name}")
        filtered_report = (
            report
            if title is None
            else report.filter(F.col("title_key") == F.md5(F.lit(title)))
        )
        # An empty label is read back as null when it is a partition value.
        return filtered_report.drop("title_key").fillna({LABEL: ""})

    return {name: read_report(name, schema) for name, schema in schemas.REPORTS.items()}


def summarise_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Build each report's legend: its series in plotting order, with their sizes and colours."""
    label_counts = (
        report.select(
            F.lit(name).alias("report"),
            LABEL,
            (F.col("count") if name == "bars" else F.lit(1)).alias("n"),
        )
        for name, report in reports.items()
    )
    bar_order = F.when(
        F.col("report") == "bars", degree_rank(F.col(LABEL))
    ).asc_nulls_last()
    return (
        reduce(DataFrame.unionByName, label_counts)
        .groupBy("report", LABEL)
        .agg(
            F.count("*").alias("n_rows"),
            F.sum("n").alias("n_postings"),
            degree_color(F.col(LABEL)).alias("color"),
        )
        .withColumn(
            "series_rank",
            F.row_number().over(Window.partitionBy("report").orderBy(bar_order, LABEL)),
        )
    )


def _report_tag(title: str | None) -> str:
    return ALL_TITLES if title is None else files.safe_folder_name(title)
