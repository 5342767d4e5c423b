"""Command-line interface: ``python -m jobatlas <command> --data FOLDER --workspace FOLDER``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from dataclasses import replace

from jobatlas import defaults
from jobatlas.functions.dates import STANDARD_DATES, EXTENDED_DATES
from jobatlas.operators.searches import SearchFailedError
from jobatlas.operators.selection import NoFinishedPostingsError
from jobatlas.plans import models, tasks
from jobatlas.plans.workspace import Workspace
from jobatlas.queries.catalog import all_queries
from jobatlas.session import build_session
from jobatlas.streaming.catalog import MERGE_STREAMS, STREAMS, start_by_name

log = logging.getLogger("jobatlas")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="jobatlas", description="Job-posting analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, description: str) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(name, help=description, description=description)
        sub.add_argument("--data", required=True, help="folder of the landed tables")
        sub.add_argument(
            "--workspace", required=True, help="folder that the job writes to"
        )
        sub.add_argument(
            "--verbose", action="store_true", help="also show Spark's own log"
        )
        return sub

    scrape = add_command(
        "scrape", "merge landed searches into the postings and label the pending ones"
    )
    scrape.add_argument(
        "title",
        nargs="?",
        help="the title searched; without it, all of scrape_runs is applied",
    )
    scrape.add_argument(
        "--locations",
        nargs="+",
        default=(),
        help="take these instead of the default locations",
    )

    ingest = add_command(
        "ingest", "merge all landed search pages into the postings as one batch"
    )
    ingest.add_argument(
        "--raw",
        action="store_true",
        help="take the JSON bodies in raw_responses instead",
    )
    ingest.add_argument(
        "--one-by-one",
        action="store_true",
        help="let each search see what earlier ones stored",
    )
    ingest.add_argument(
        "--whole-hits",
        action="store_true",
        help="as --raw, and store unknown members of hits too",
    )
    for sub in (scrape, ingest):
        sub.add_argument(
            "--strict",
            action="store_true",
            help="fail on an error response instead of setting it aside",
        )

    add_command(
        "requests",
        "write the search pages and posting pages that a fetcher must still request",
    )
    add_command("enrich", "label the pending postings whose pages have landed")

    analyse = add_command("analyse", "publish the count table and both maps of a title")
    analyse.add_argument(
        "title", nargs="?", help="the title searched; without it, every title"
    )
    title_filter_group = analyse.add_mutually_exclusive_group()
    title_filter_group.add_argument(
        "--learned",
        action="store_true",
        help="filter job titles by the relevance model",
    )
    title_filter_group.add_argument(
        "--pattern",
        nargs=2,
        action="append",
        metavar=("TITLE", "REGEX"),
        help="filter job titles by your own patterns",
    )
    analyse.add_argument(
        "--metros-only",
        dest="include_others",
        action="store_false",
        help="leave 'others' out of the count table",
    )
    analyse.add_argument(
        "--radius",
        type=float,
        default=defaults.RADIUS,
        help="reach of a metro, in degrees",
    )
    analyse.add_argument(
        "--legacy-zero-distance",
        action="store_true",
        help="misplace postings on a centre as older reports did",
    )

    locations = add_command("locations", "rebuild the cached default locations")
    locations.add_argument(
        "--gazetteer", help="a CSV file to read instead of the gazetteer_lines table"
    )

    importer = add_command(
        "import", "add the postings of a document store, with their pages"
    )
    importer.add_argument(
        "export", help="file or folder with one JSON document per line"
    )

    relabel = add_command(
        "relabel", "label the imported pages again, without a new fetch"
    )
    for degree_type in ("phd", "ms", "undergrad"):
        relabel.add_argument(
            f"--{degree_type}",
            nargs="+",
            default=(),
            help="further keywords of this kind",
        )

    add_command(
        "correct", "overwrite labels with the latest verdicts in degree_reviews"
    )
    add_command("compact", "write the postings table out as one plain Parquet folder")

    train = add_command("train", "train a model and save it with its held-out accuracy")
    predict = add_command(
        "predict",
        "write the predictions of a saved model, training it first if there is none",
    )
    for sub in (train, predict):
        sub.add_argument("model", choices=models.MODEL_SPECS)

    query = add_command("query", "write the result of a ready-made query as Parquet")
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of: %(choices)s"
    )

    stream = add_command("stream", "work off newly landed files")
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--every",
        help="keep running and look for files this often, such as '5 minutes'",
    )
    stream.add_argument(
        "--files-per-batch",
        type=int,
        help="take this many files at a time, but never cut a run",
    )
    for sub in (scrape, ingest, stream):
        sub.add_argument(
            "--wider-dates",
            action="store_true",
            help="also read fractions, US zones and bare days",
        )
        sub.add_argument(
            "--date-patterns",
            nargs="+",
            default=(),
            help="also read dates like 'dd/MM/yyyy', as UTC",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    parser = build_parser()
    options = _build_job_options(**vars(parser.parse_args(argv)))
    command, data_dir, workspace_dir, verbose = map(
        options.pop, ("command", "data", "workspace", "verbose")
    )
    if (
        command == "stream"
        and "dates" in options
        and options["name"] not in MERGE_STREAMS
    ):
        parser.error(f"only the streams {' and '.join(MERGE_STREAMS)} read dates")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session()
    spark.sparkContext.setLogLevel("INFO" if verbose else "WARN")
    workspace = Workspace(spark, workspace_dir)
    try:
        if command == "stream":
            start_by_name(workspace, data_dir, **options).awaitTermination()
        elif command == "query":
            _save_query_result(workspace, data_dir, **options)
        else:
            tasks.run_task(command, workspace, data_dir, **options)
    except (SearchFailedError, NoFinishedPostingsError, FileNotFoundError) as error:
        log.error("%s", error)
        return 1
    return 0


def _build_job_options(
    wider_dates: bool = False,
    date_patterns: Sequence[str] = (),
    pattern: Sequence | None = None,
    **options,
) -> dict:
    """Convert the date and pattern CLI flags to job options, passing other options through unchanged."""
    if wider_dates or date_patterns:
        formats = EXTENDED_DATES if wider_dates else STANDARD_DATES
        options["dates"] = replace(
            formats, patterns=(*formats.patterns, *date_patterns)
        )
    if pattern:
        options["patterns"] = dict(pattern)
    return options


def _save_query_result(workspace: Workspace, data_dir: str, name: str) -> None:
    with workspace.folder(f"results/{name}").new_version() as path:
        all_queries()[name](workspace.spark, data_dir).write.parquet(path)
    log.info("The result is in %s", path)
