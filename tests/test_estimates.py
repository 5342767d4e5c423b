"""Sketches and samples stay within their error bounds on the largest tables."""

import math
import re
import string
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from jobatlas.operators import maps
from jobatlas.queries import learning, reports, searches, searches_sql
from jobatlas.sources.tables import read_table
from tests.compare import load, run_sql


@pytest.fixture(params=["large_dir", "hostile_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_by_label(data_dir):
    by_label = defaultdict(list)
    for row in load(data_dir, "postings"):
        if row["finished_processing"] and row["degree_classification"] is not None:
            by_label[row["degree_classification"]].append(row)
    return by_label


def test_search_reach(spark, data_dir):
    exact = run_sql(searches_sql.EXACT_SEARCH_REACH, data_dir).to_pylist()
    estimates = {
        (row.title, row.loc): row
        for row in searches.approx_search_reach(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact)
    for row in exact:
        estimate = estimates[row["title"], row["loc"]]
        assert estimate.scope == ("title" if row["loc"] == "(all)" else "location")
        assert estimate.approx_postings == pytest.approx(
            row["n_postings"], rel=0.03, abs=1
        )


def test_discovery_delay(spark, data_dir):
    delays = defaultdict(list)
    for row in run_sql(searches_sql.EXACT_DISCOVERY_DELAYS, data_dir).to_pylist():
        delays[row["title"]].append(row["delay"])
    estimates = searches.approx_discovery_delay(spark, data_dir).collect()
    assert {row.title: row.n_postings for row in estimates} == {
        title: len(values) for title, values in delays.items()
    }
    for row in estimates:
        exact = sorted(delays[row.title])
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert value in exact
            lower_rank = bisect_left(exact, value) / len(exact)
            upper_rank = bisect_right(exact, value) / len(exact)
            assert lower_rank - 0.005 <= quantile <= upper_rank + 0.005


def test_frequent_job_titles(spark, data_dir):
    ascii_lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    estimates = learning.approx_frequent_job_titles(spark, data_dir).collect()
    for label, rows in load_by_label(data_dir).items():
        names = (
            re.sub(r"(?a)\s+", " ", row["jobtitle"] or "")
            .strip(" ")
            .translate(ascii_lower)
            for row in rows
        )
        exact = Counter(filter(None, names))
        total, label_estimates = exact.total(), [
            row for row in estimates if row.degree_classification == label
        ]
        assert {row.job_name for row in label_estimates} >= {
            name for name, n in exact.items() if n >= 0.005 * total
        }
        for row in label_estimates:
            assert row.label_total == total and exact[row.job_name] >= 0.0025 * total
            assert abs(row.approx_postings - exact[row.job_name]) <= 0.0025 * total


def test_point_sample(spark, data_dir):
    sample = reports.map_point_sample(spark, data_dir).collect()
    for label, rows in load_by_label(data_dir).items():
        coord_columns = ("latitude", "longitude")
        points = [
            row
            for row in rows
            if not any(row[x] is None or math.isnan(row[x]) for x in coord_columns)
        ]
        weights = {
            row.jobkey: row.weight
            for row in sample
            if row.degree_classification == label
        }
        assert len(weights) == min(len(points), 500) and sum(
            weights.values()
        ) == pytest.approx(len(points))
        for column in ("latitude", "longitude", "post_date"):
            population = sorted(row[column] for row in points)
            sampled = sorted(row[column] for row in points if row["jobkey"] in weights)
            cdf_diffs = (
                abs(
                    bisect_left(population, x) / len(population)
                    - bisect_left(sampled, x) / len(sampled)
                )
                for x in population
            )
            assert all(diff <= 0.12 for diff in cdf_diffs)
    repartitioned_sample = maps.sample_points(
        read_table(spark, data_dir, "postings").repartition(7)
    )
    assert sorted(repartitioned_sample.collect()) == sorted(sample)
