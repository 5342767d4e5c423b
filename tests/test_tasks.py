"""Tests for the scrape and analyse tasks through the Python API and the CLI."""

import json
from contextlib import suppress
from pathlib import Path

import pytest

from jobatlas import cli
from jobatlas.operators.selection import NoFinishedPostingsError
from jobatlas.plans import analyse, models, tasks
from jobatlas.plans.requests import read_requests
from jobatlas.streaming.catalog import start_by_name
from tests.builders import (
    at,
    fetch,
    hit,
    write_input_file,
    metro_rows,
    posting,
    request,
    search_page,
    table,
)

ML = "machine learning"
AUSTIN = {"latitude": 30.3, "longitude": -97.7}


@pytest.fixture
def data_dir(spark, tmp_path):
    """Write input data for two scrape runs of one title, with no stored postings or metro list."""
    input_dir = tmp_path / "data"
    pages = [
        search_page(
            1,
            0,
            [hit("a", 10, "Data Analyst", **AUSTIN)],
            title=ML,
            loc="Austin, Texas",
        ),
        search_page(
            2, 0, [hit("b", 10, "Data Engineer")], title=ML, loc="Elsewhere", loc_ord=1
        ),
        search_page(
            3,
            0,
            [hit("c", 20, "Chef", **AUSTIN)],
            title=ML,
            loc="Austin, Texas",
            run_id=2,
        ),
        search_page(
            4,
            25,
            [hit("a", 10), hit("late", 5)],
            title=ML,
            loc="Austin, Texas",
            run_id=2,
        ),
        search_page(
            5, 0, None, title=ML, loc="Broken", run_id=2, error_message="no such place"
        ),
    ]
    write_input_file(input_dir, "search_pages", pages)
    write_input_file(
        input_dir,
        "posting_pages",
        [fetch(1, "a", "PhD"), fetch(2, "b", "MS or PhD"), fetch(3, "c", "")],
    )
    write_input_file(
        input_dir,
        "gazetteer_lines",
        [{"line_no": 0, "csv_line": "Austin,United States,Texas"}],
    )
    write_input_file(
        input_dir,
        "scrape_runs",
        [{"run_id": i, "title": ML, "started_at": at(i)} for i in (1, 2)],
    )
    return str(input_dir)


@pytest.fixture
def command(spark, workspace, data_dir, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main(
        [*args, "--data", data_dir, "--workspace", workspace.root]
    )


def labels(workspace):
    return {
        row.jobkey: row.degree_classification
        for row in workspace.postings.read().collect()
    }


def bars(workspace):
    return sorted(
        row[:3] for row in analyse.read_reports(workspace, ML)["bars"].collect()
    )


def test_scrape_and_analyse_commands(workspace, command, caplog):
    assert command("analyse", ML) == 1 and "Run the scrape task first" in caplog.text
    assert command("scrape", ML) == command("analyse", ML) == 0
    assert labels(workspace) == {"a": "phd", "c": "unknown"}
    assert bars(workspace) == [("phd", "Austin, TX", 1)]

    assert (
        command("scrape", ML, "--locations", "Elsewhere") == command("analyse", ML) == 0
    )
    assert bars(workspace) == [("ms/phd", "others", 1), ("phd", "Austin, TX", 1)]
    outside_df = analyse.read_reports(workspace, ML)["outside"]
    assert outside_df.select("jobkey", "degree_classification", "color").collect() == [
        ("b", "ms/phd", "gold")
    ]
    assert all("degree_classification=" in path for path in outside_df.inputFiles())


def test_strict_scrape_fails_and_logs_search_error(command, caplog):
    assert command("scrape", ML, "--strict", "--locations", "Broken") == 1
    assert "no such place" in caplog.text


def test_maintenance_commands(spark, workspace, data_dir, command, tmp_path):
    (tmp_path / "cities.csv").write_text(
        "name,country,region\nReno,United States,Nevada\n"
    )
    assert (
        command("locations", "--gazetteer", str(tmp_path / "cities.csv"))
        == command("scrape")
        == 0
    )
    assert labels(workspace) == {}

    write_input_file(
        data_dir,
        "degree_reviews",
        [
            {
                "review_id": 1,
                "jobkey": "b",
                "reviewed_at": at(0),
                "reviewed_degree": "ms",
            }
        ],
    )
    assert command("stream", "ingest") == command("correct") == command("compact") == 0
    compacted_df = spark.read.parquet(workspace.postings.latest())
    assert dict(compacted_df.select("jobkey", "degree_classification").collect()) == {
        "a": None,
        "b": "ms",
        "c": None,
    }


def test_ingest_and_enrich_commands_are_idempotent(workspace, data_dir, command):
    result = {
        "jobkey": "b",
        "url": "https://jobs.example/b",
        "date": "2024-07-01 00:00:00",
    }
    bodies = [json.dumps({"totalResults": 99, "results": [result, None]}), "{"]
    write_input_file(
        data_dir,
        "raw_responses",
        [request(10 + i, 25 * i, body_json=body) for i, body in enumerate(bodies)],
    )
    assert (
        command("ingest", "--raw")
        == command("enrich")
        == command("ingest", "--raw")
        == 0
    )
    assert labels(workspace) == {"b": "ms/phd"}
    assert [
        row.body_json for row in workspace.malformed_responses.read().collect()
    ] == ["{"]
    assert sorted(row.reason for row in workspace.quarantine.read().collect()) == [
        "error_response",
        "no_jobkey",
    ]
    assert command("ingest", "--strict") == 1


def test_query_command(spark, workspace, command):
    assert command("query", "search_errors") == 0
    assert (
        spark.read.parquet(workspace.folder("results/search_errors").latest())
        .first()
        .loc
        == "Broken"
    )


def test_predictions_use_saved_model_until_retrained(
    spark, workspace, data_dir, command
):
    def run_prediction():
        assert command("predict", models.RELEVANCE) == 0
        return (
            spark.read.parquet(
                workspace.folder(f"predictions/{models.RELEVANCE}").latest()
            )
            .first()
            .predicted
        )

    def write_title_labels(label_ids, relevant):
        label_fields = {"title": ML, "jobtitle": "Chef", "relevant": relevant}
        write_input_file(
            data_dir,
            "title_labels",
            [{"label_id": i, **label_fields, "held_out": i == 0} for i in label_ids],
        )

    write_input_file(
        data_dir, "postings", [posting("z", titles=[ML], label="ms", jobtitle="Chef")]
    )
    write_title_labels(range(3), False)
    assert run_prediction() is False
    assert models.read_held_out_scores(workspace, models.RELEVANCE)[:2] == (1, 1.0)
    write_title_labels(range(3, 20), True)
    assert run_prediction() is False
    assert command("train", models.RELEVANCE) == 0 and run_prediction() is True


def test_run_stays_pending_until_its_pages_arrive(workspace, data_dir, command):
    write_input_file(
        data_dir,
        "scrape_runs",
        [{"run_id": 3, "title": ML, "started_at": at(3), "given_locations": ["Later"]}],
    )
    assert command("scrape") == 0
    write_input_file(
        data_dir,
        "search_pages",
        [search_page(6, 0, [hit("b", 30)], title=ML, loc="Later", run_id=3)],
    )
    assert command("scrape") == 0
    assert labels(workspace) == {"a": "phd", "b": "ms/phd", "c": "unknown"}
    assert sorted(
        row.run_id for row in workspace.new_per_location.read().collect()
    ) == [1, 2, 3]


def test_late_page_is_merged_using_high_water_marks_of_its_run(
    workspace, data_dir, command
):
    assert command("scrape") == 0
    late_pages = [search_page(6, 25, [hit("b", 7)], title=ML, loc="Austin, Texas")]
    late_pages += [
        search_page(
            7, 50, [hit("too far back", 4)], title=ML, loc="Austin, Texas", run_id=2
        )
    ]
    write_input_file(data_dir, "search_pages", late_pages)
    assert command("scrape") == 0
    assert labels(workspace) == {"a": "phd", "b": "ms/phd", "c": "unknown"}
    assert sorted(
        row.run_id for row in workspace.new_per_location.read().collect()
    ) == [1, 1, 2]

    version_before_replay = workspace.postings.latest()
    write_input_file(data_dir, "search_pages", late_pages)
    assert (
        command("scrape") == 0 and workspace.postings.latest() == version_before_replay
    )


def test_scrape_without_runs_is_noop(workspace, tmp_path):
    input_tables = {
        "postings": [posting("a")],
        "posting_pages": [fetch(1, "a", "PhD")],
        "scrape_runs": [],
        "search_pages": [],
    }
    for name, rows in input_tables.items():
        write_input_file(tmp_path, name, rows)
    tasks.run_task("scrape", workspace, str(tmp_path))
    assert labels(workspace) == {"a": None} and workspace.postings.latest() is None


def test_later_jobs_preserve_extra_fields_and_extended_format_dates(
    workspace, data_dir, command
):
    pay = {"=max": [1.5, None, '="é\\'], "id": 10**20}
    extra_fields = {"promoted": True, "finished_processing": True, "pay": pay, "": None}
    results = [
        {
            "jobkey": "b",
            "url": "https://jobs.example/b",
            "date": "1 Jan 1970 00:00:01.25 EST",
            **extra_fields,
        }
    ]
    results += [{"jobkey": "d", "date": "02/01/1970"}, {"jobkey": "e", "date": "soon"}]
    write_input_file(
        data_dir,
        "raw_responses",
        [request(10, body_json=json.dumps({"totalResults": 3, "results": results}))],
    )
    assert (
        command(
            "ingest", "--whole-hits", "--wider-dates", "--date-patterns", "dd/MM/yyyy"
        )
        == 0
    )
    assert [
        (row.jobkey, row.reason) for row in workspace.quarantine.read().collect()
    ] == [("e", "unreadable_date")]
    assert command("ingest") == command("enrich") == 0
    stored = {row.jobkey: row for row in workspace.postings.read().collect()}
    assert (
        stored["b"].post_date,
        stored["b"].search_title,
        labels(workspace)["b"],
    ) == (18001.25, ["ml", ML], "ms/phd")
    assert json.loads(stored["b"].extra_json) == extra_fields
    assert (stored["d"].post_date, stored["d"].extra_json, stored["a"].extra_json) == (
        86400,
        "{}",
        None,
    )


def test_pending_requests_are_overwritten_as_pages_arrive(workspace, data_dir, command):
    def generate_requests():
        assert command("requests") == 0
        return {
            kind: sorted(df.drop("title", "loc").collect())
            for kind, df in read_requests(workspace).items()
        }

    write_input_file(
        data_dir,
        "scrape_runs",
        [{"run_id": 3, "title": ML, "started_at": at(3), "given_locations": ["Later"]}],
    )
    write_input_file(data_dir, "posting_pages", [fetch(4, "late", None)] * 2)
    assert generate_requests() == {
        "search": [(1, 0, 25, 0), (2, 0, 50, 0), (3, 0, 0, 0)],
        "page": [("https://jobs.example/late", 1, 1)],
    }
    write_input_file(data_dir, "posting_pages", [fetch(5, "late", "")])
    response_fields = {"title": ML, "loc": "Austin, Texas", "body_json": "{"}
    write_input_file(
        data_dir,
        "raw_responses",
        [
            request(1, 0, **response_fields),
            request(8, 25, **response_fields),
            request(9, 25, **response_fields),
        ],
    )
    assert generate_requests() == {
        "search": [(1, 0, 25, 2), (2, 0, 50, 0), (3, 0, 0, 0)],
        "page": [],
    }
    assert workspace.postings.latest() is None


def test_import_preserves_embedded_html_per_posting(
    spark, workspace, command, tmp_path, crash_after
):
    embedded_pages = {
        "a": "TVNj",
        "b": {"$binary": {"base64": "6SBQaEQ="}},
        "c": {"$binary": ""},
        "d": None,
    }
    documents = [
        posting(key, label="ms", url="shared", date=1, html_posting=page)
        for key, page in embedded_pages.items()
    ]
    (tmp_path / "export.json").write_text("\n".join(map(json.dumps, documents * 2)))
    with pytest.raises(RuntimeError), crash_after(workspace.imported_pages):
        command("import", str(tmp_path / "export.json"))
    assert (
        command("import", str(tmp_path / "export.json"))
        == command("relabel", "--ms", "msc")
        == 0
    )
    pages_df = workspace.imported_pages.read().drop("url")
    assert sorted(pages_df.collect()) == [("a", b"MSc"), ("b", b"\xe9 PhD"), ("c", b"")]
    relabelled_df = spark.read.parquet(workspace.folder("relabelled").latest())
    assert sorted(relabelled_df.collect()) == [
        ("a", "ms", "ms"),
        ("b", "ms", "phd"),
        ("c", "ms", "unknown"),
    ]
    assert labels(workspace) == dict.fromkeys("abcd", "ms")


def test_analyse_supports_title_filters_and_metros_only(workspace, data_dir, command):
    def read_map_jobkeys(title):
        return sorted(
            row.jobkey
            for row in analyse.read_reports(workspace, title)["map"].collect()
        )

    jobs_by_key = {
        "a": ("Data Analyst", AUSTIN),
        "b": ("Chef", AUSTIN),
        "c": ("Chef", {}),
        "d": (None, {}),
    }
    titles = [ML, ML.upper()]
    postings = [
        posting(key, 1, titles, label="ms", jobtitle=job_title, **coords)
        for key, (job_title, coords) in jobs_by_key.items()
    ]
    write_input_file(data_dir, "postings", postings)
    title_labels = [
        {
            "title": ML,
            "jobtitle": job_title,
            "relevant": job_title == "Chef",
            "held_out": False,
        }
        for job_title, _ in jobs_by_key.values()
    ]
    write_input_file(data_dir, "title_labels", title_labels * 3)

    assert (
        command("analyse", "never searched", "--learned") == 1
        and not Path(workspace.root).exists()
    )
    assert command("analyse", "--learned") == 0
    assert read_map_jobkeys(ML) == read_map_jobkeys(ML.upper()) == ["b", "c"]
    assert bars(workspace) == [("ms", "Austin, TX", 1), ("ms", "others", 1)]

    assert command("analyse", ML, "--pattern", ML, "Chef|Analyst", "--metros-only") == 0
    assert (read_map_jobkeys(ML), read_map_jobkeys(ML.upper()), bars(workspace)) == (
        ["a", "b", "c"],
        ["b", "c"],
        [("ms", "Austin, TX", 2)],
    )


def test_import_then_ingest_from_json_lines(spark, workspace, tmp_path):
    document = {
        "_id": {"$oid": "0" * 24},
        "jobkey": "a",
        "date": 15,
        "search_title": ["ml"],
        "search_location": ["X"],
        "finished_processing": True,
        "degree_classification": "ms",
        "html_posting": {"$binary": {"base64": "TVM=", "subType": "00"}},
    }
    (tmp_path / "export.json").write_text(f"{json.dumps(document)}\n" * 2)
    pages = [
        search_page(1, 0, [hit("b", 20), hit("a", 15)]),
        search_page(2, 25, [hit("c", 10)]),
    ]
    (tmp_path / "search_pages.json").write_text(
        "\n".join(json.dumps(page, default=str) for page in pages)
    )

    tasks.run_task(
        "import", workspace, str(tmp_path), export=str(tmp_path / "export.json")
    )
    start_by_name(workspace, str(tmp_path), "ingest").awaitTermination()
    assert workspace.postings.read().count() == 2 and labels(workspace) == {
        "a": "ms",
        "b": None,
    }
    with pytest.raises(FileNotFoundError, match="posting_pages"):
        tasks.run_task("scrape", workspace, str(tmp_path), title="ml")


def test_scrape_resumes_after_crash_at_each_write(workspace, data_dir, crash_after):
    for crash_count in range(8):
        with suppress(RuntimeError), crash_after(workspace.postings):
            tasks.run_task("scrape", workspace, data_dir)
            break
    assert crash_count == len(list(workspace.postings.versions())) >= 2
    assert labels(workspace) == {"a": "phd", "c": "unknown"}
    assert sorted(workspace.new_per_location.read().collect()) == [
        (1, "Austin, Texas", 1),
        (2, "Austin, Texas", 1),
    ]


def test_scrape_labels_backlog_when_title_has_no_runs(spark, workspace, data_dir):
    workspace.start_from(table(spark, "postings", [posting("b")]))
    tasks.run_task("scrape", workspace, data_dir, title="never searched")
    assert labels(workspace) == {"b": "ms/phd"}


def test_finished_postings_check_runs_before_job_title_filter(spark, workspace):
    metros_df = table(spark, "metros", metro_rows(("A", 0, 0)))
    postings_df = table(
        spark,
        "postings",
        [posting("a", titles=[ML], label="ms", jobtitle="Chef"), posting("b")],
    )
    with pytest.raises(NoFinishedPostingsError):
        analyse.locate_postings(postings_df, metros_df, "ml")
    assert not Path(workspace.root).exists()

    analyse.publish_reports(
        workspace, ML, analyse.locate_postings(postings_df, metros_df, ML)
    )
    assert analyse.summarise_reports(analyse.read_reports(workspace, ML)).isEmpty()


def test_radius_and_legacy_options(spark):
    metros_df = table(spark, "metros", metro_rows(("A", 0, 0), ("B", 0, 1.5)))
    postings_df = table(
        spark, "postings", [posting("a", label="ms", latitude=0.0, longitude=0.0)]
    )
    option_sets = [(2, False), (2, True), (1, True)]
    cities = [
        analyse.locate_postings(postings_df, metros_df, "ml", *options)
        .first()
        .closest_city
        for options in option_sets
    ]
    assert cities == ["A", "B", "A"]


def test_unknown_task_raises_value_error(workspace, data_dir):
    with pytest.raises(ValueError, match="scrape, analyse"):
        tasks.run_task("plot", workspace, data_dir)
