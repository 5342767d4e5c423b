"""Read and parse the gazetteer, a CSV of world cities whose first three fields are city, country and region."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobatlas import defaults

# Standard CSV: quotes inside quoted fields are escaped by doubling, and whitespace is preserved.
CSV_DIALECT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_CSV_FIELD_PATTERN = r'(?:"(?:[^"]+|"")*+")?+[^,]*+'


def read_gazetteer_file(spark: SparkSession, path: str) -> DataFrame:
    """Read one CSV file as ``gazetteer_lines``. Line numbers increase in file order but may have gaps."""
    lines_df = spark.read.text(path)
    return lines_df.select(
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("csv_line"),
    )


def parse_gazetteer(lines_df: DataFrame) -> DataFrame:
    """Parse each line into ``city``, ``country`` and ``region``, or record its rejection reason in ``fault``."""
    line = F.col("csv_line")
    reject_reason = F.when(
        F.regexp_count(line, F.lit('"')) % 2 == 1, "unbalanced_quotes"
    ).when(
        ~line.rlike(rf"\A{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN},"), "too_few_fields"
    )
    field_names = ("city", "country", "region")
    record = F.from_csv(
        line, ", ".join(f"{name} string" for name in field_names), CSV_DIALECT
    )
    fields = [
        F.when(
            F.col("fault").isNull(), F.coalesce(F.col("record")[name], F.lit(""))
        ).alias(name)
        for name in field_names
    ]
    return lines_df.withColumns({"fault": reject_reason, "record": record}).select(
        "line_no", "csv_line", *fields, "fault"
    )


def get_country_locations(
    gazetteer_df: DataFrame, country: str = defaults.COUNTRY
) -> DataFrame:
    """Return a country's cities as 'city, region' search locations, preserving file order and duplicates."""
    return gazetteer_df.filter(F.col("country") == country).select(
        F.col("line_no").alias("loc_ord"),
        F.concat_ws(", ", "city", "region").alias("loc"),
    )
