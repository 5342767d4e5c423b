"""Run a batch task by name, reading from a data directory and writing to a workspace."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from jobatlas import defaults
from jobatlas.functions.dates import STANDARD_DATES, DateFormats
from jobatlas.functions.degrees import STANDARD_KEYWORDS
from jobatlas.operators.classifier import Model
from jobatlas.plans import analyse, enrich, imports, ingest, models, requests, scrape
from jobatlas.plans.locations import load_default_locations
from jobatlas.plans.workspace import Workspace
from jobatlas.sources import tables
from jobatlas.sources.gazetteer import read_gazetteer_file

log = logging.getLogger(__name__)


def scrape_task(
    workspace: Workspace,
    data_dir: str,
    title: str | None = None,
    locations: Sequence[str] = (),
    strict: bool = False,
    dates: DateFormats = STANDARD_DATES,
) -> None:
    """Apply the landed runs for ``title``, or all runs in the ``scrape_runs`` table if no title is given."""
    landed = scrape.LandedTables.read(workspace.spark, data_dir)
    if title is not None:
        scrape.scrape(workspace, landed, title, locations, strict, dates)
    elif locations:
        raise ValueError("Locations can only be given together with a title.")
    else:
        scrape.apply_runs(
            workspace,
            landed,
            tables.read_table(workspace.spark, data_dir, "scrape_runs"),
            strict,
            dates,
        )


def analyse_task(
    workspace: Workspace,
    data_dir: str,
    title: str | None = defaults.TITLE,
    radius: float = defaults.RADIUS,
    legacy_zero_distance: bool = False,
    learned: bool = False,
    patterns: Mapping[str, str] = defaults.JOB_TITLE_FILTERS,
    include_others: bool = True,
) -> None:
    """Publish reports for ``title`` (all titles if None) from the latest committed version of the postings table.

    Job titles are filtered by ``patterns`` or, if ``learned`` is set, by the saved relevance model, which is trained
    first if none exists. If ``include_others`` is False, the count table excludes postings that are not near any metro.
    """
    postings = workspace.postings.read()
    metros = tables.read_metros(workspace.spark, data_dir)

    def filter_relevant(candidates: DataFrame) -> DataFrame:
        if learned:
            return analyse.make_model_filter(
                _load_or_train_model(workspace, data_dir, models.RELEVANCE)
            )(candidates)
        return analyse.make_pattern_filter(patterns)(candidates)

    located = analyse.locate_postings(
        postings, metros, title, radius, legacy_zero_distance, filter_relevant
    )
    log.info(
        "The reports are in %s",
        analyse.publish_reports(workspace, title, located, include_others),
    )


def ingest_task(
    workspace: Workspace,
    data_dir: str,
    raw: bool = False,
    strict: bool = False,
    one_by_one: bool = False,
    whole_hits: bool = False,
    dates: DateFormats = STANDARD_DATES,
) -> None:
    """Merge all of ``search_pages`` or ``raw_responses`` as a single batch, including unplanned searches.

    ``whole_hits`` implies ``raw`` and stores each new posting with the unrecognised JSON fields of its hit.
    """
    if raw or whole_hits:
        responses = tables.read_table(workspace.spark, data_dir, "raw_responses")
        pages = ingest.land_responses(workspace, responses, whole_hits=whole_hits)
    else:
        pages = tables.read_table(workspace.spark, data_dir, "search_pages")
    changes = ingest.ingest(
        workspace, pages, strict=strict, one_by_one=one_by_one, dates=dates
    )
    log.info("%d postings were added or gained a title or location.", changes.count())


def requests_task(workspace: Workspace, data_dir: str) -> None:
    """Publish the outstanding search page and posting page requests for the runs in ``scrape_runs``."""
    runs = tables.read_table(workspace.spark, data_dir, "scrape_runs")
    raw_responses = tables.read_if_present(workspace.spark, data_dir, "raw_responses")
    path = requests.publish_requests(
        workspace,
        scrape.LandedTables.read(workspace.spark, data_dir),
        runs,
        raw_responses,
    )
    log.info("The requests are in %s", path)


def enrich_task(workspace: Workspace, data_dir: str) -> None:
    """Label the pending postings whose pages have landed."""
    labelled = enrich.enrich(
        workspace, tables.read_posting_pages(workspace.spark, data_dir)
    )
    log.info("%d postings were labelled.", labelled.count())


def train_task(workspace: Workspace, data_dir: str, model: str) -> None:
    """Train a model from ``models.MODEL_SPECS`` and save it with its held-out accuracy."""
    spec = models.MODEL_SPECS[model]
    spec.train(
        workspace,
        *(_read_current_table(workspace, data_dir, name) for name in spec.trained_on),
    )


def predict_task(workspace: Workspace, data_dir: str, model: str) -> None:
    """Apply a saved model and write its predictions, training the model first if none exists."""
    spec = models.MODEL_SPECS[model]
    trained_model = _load_or_train_model(workspace, data_dir, model)
    input_df = _read_current_table(workspace, data_dir, spec.applied_to)
    with workspace.folder(f"predictions/{model}").new_version() as path:
        spec.apply(input_df, trained_model).write.parquet(path)
    log.info("The predictions are in %s", path)


def locations_task(
    workspace: Workspace, data_dir: str, gazetteer: str | None = None
) -> None:
    """Rebuild the default locations from a CSV file if given, otherwise from the ``gazetteer_lines`` table."""
    if gazetteer:
        lines = read_gazetteer_file(workspace.spark, gazetteer)
    else:
        lines = tables.read_table(workspace.spark, data_dir, "gazetteer_lines")
    log.info(
        "There are %d default locations.",
        load_default_locations(workspace, lines, refresh=True).count(),
    )


def correct_task(workspace: Workspace, data_dir: str) -> None:
    """Overwrite labels with the latest manual reviews in the ``degree_reviews`` table."""
    corrected = enrich.apply_reviews(
        workspace, tables.read_table(workspace.spark, data_dir, "degree_reviews")
    )
    log.info("%d postings changed.", corrected.filter("changed").count())


def import_task(workspace: Workspace, data_dir: str, export: str) -> None:
    """Import postings and their pages from a document store export. Existing keys are left unchanged."""
    log.info(
        "%d postings were imported.", imports.import_export(workspace, export).count()
    )


def relabel_task(
    workspace: Workspace,
    data_dir: str,
    phd: Sequence[str] = (),
    ms: Sequence[str] = (),
    undergrad: Sequence[str] = (),
) -> None:
    """Relabel the imported pages using additional keywords, and write each new label alongside the stored one."""
    labelled = imports.with_imported_page(
        workspace, STANDARD_KEYWORDS.plus(phd, ms, undergrad)
    )
    with workspace.folder("relabelled").new_version() as path:
        labelled.dropna(subset="page_label").select(
            "jobkey", "degree_classification", "page_label"
        ).write.parquet(path)
    log.info("The labels are in %s", path)


def compact_task(workspace: Workspace, data_dir: str) -> None:
    """Compact the postings table into a full snapshot for consumers that do not use this library."""
    workspace.postings.compact()
    log.info("The postings are in %s", workspace.postings.latest())


TASKS = {
    "scrape": scrape_task,
    "analyse": analyse_task,
    "ingest": ingest_task,
    "enrich": enrich_task,
    "train": train_task,
    "predict": predict_task,
    "locations": locations_task,
    "correct": correct_task,
    "import": import_task,
    "relabel": relabel_task,
    "requests": requests_task,
    "compact": compact_task,
}


def run_task(name: str, workspace: Workspace, data_dir: str, **options) -> None:
    """Run the named task with ``options``. A new workspace is seeded with the postings in ``data_dir``, if present."""
    if name not in TASKS:
        raise ValueError(
            f"There is no task {name!r}. Choose one of: {', '.join(TASKS)}."
        )
    workspace.start_from(tables.read_if_present(workspace.spark, data_dir, "postings"))
    TASKS[name](workspace, data_dir, **options)


def _load_or_train_model(
    workspace: Workspace, data_dir: str, name: str
) -> Model | None:
    """Load the saved model, training it first if none exists."""
    if models.load_model(workspace, name) is None:
        train_task(workspace, data_dir, name)
    return models.load_model(workspace, name)


def _read_current_table(workspace: Workspace, data_dir: str, name: str) -> DataFrame:
    """Read ``postings`` from the workspace, or any other table from the data directory."""
    return (
        workspace.postings.read()
        if name == "postings"
        else tables.read_table(workspace.spark, data_dir, name)
    )
