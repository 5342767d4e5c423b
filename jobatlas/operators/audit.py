"""Data quality checks that flag postings unsuitable for enrichment or reporting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobatlas import defaults
from jobatlas.functions import geo
from jobatlas.functions.text import distinct_values
from jobatlas.operators import skew


def audit_postings(postings: DataFrame) -> DataFrame:
    """Return one row per posting and failed check (``fault``). Valid postings produce no rows."""
    label = F.col("degree_classification")
    checks = {
        "no_url": F.col("url").isNull() | (F.col("url") == ""),
        "no_jobtitle": F.col("jobtitle").isNull() | (F.trim("jobtitle") == ""),
        "no_coordinates": ~geo.has_coordinates(),
        "coordinates_out_of_range": geo.has_coordinates()
        & ~geo.has_valid_coordinates(),
        "bad_provenance": _is_invalid_list("search_title")
        | _is_invalid_list("search_location"),
        "bad_label": F.when(
            F.col("finished_processing"),
            label.isNull() | ~label.isin(*defaults.DEGREES),
        ).otherwise(label.isNotNull()),
    }
    violations = F.array(
        *(F.when(failed, check_name) for check_name, failed in checks.items())
    )
    row_violations = postings.select(
        "jobkey", F.explode(violations).alias("fault")
    ).dropna()

    with_url = postings.filter(F.col("url") != "")
    duplicate_urls = with_url.groupBy("url").count().filter("count > 1")
    with_duplicate_url = skew.salted_join(
        with_url, duplicate_urls, ["url"], ["jobkey"], "left_semi"
    )
    return row_violations.unionByName(
        with_duplicate_url.select("jobkey", F.lit("shared_url").alias("fault"))
    )


def _is_invalid_list(col_name: str) -> Column:
    return (F.size(col_name) == 0) | (
        F.size(distinct_values(col_name)) < F.size(col_name)
    )
