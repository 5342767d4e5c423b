"""Read input tables from a data folder.

Table ``t`` is read from the file or folder ``t.parquet``, falling back to ``t.json`` in JSON Lines format.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobatlas import defaults
from jobatlas.sources import files, schemas

# Supported formats and their reader options. FAILFAST prevents a corrupt record from becoming a row of nulls.
FORMATS = {"parquet": {}, "json": {"mode": "FAILFAST", "timeZone": "UTC"}}

# By default, a file stream ignores files over a week older than the newest, which could skip backfills.
MAX_FILE_AGE = "36500d"


def detect_table_format(spark: SparkSession, data_dir: str, name: str) -> str | None:
    """Return the table's file format, or None if the table does not exist."""
    return next(
        (
            file_format
            for file_format in FORMATS
            if files.exists(spark, f"{data_dir}/{name}.{file_format}")
        ),
        None,
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    file_format = _require_table_format(spark, data_dir, name)
    return spark.read.load(
        f"{data_dir}/{name}.{file_format}",
        file_format,
        schemas.TABLES[name],
        **FORMATS[file_format],
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_if_present(spark: SparkSession, data_dir: str, name: str) -> DataFrame | None:
    return (
        read_table(spark, data_dir, name)
        if detect_table_format(spark, data_dir, name)
        else None
    )


def read_posting_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the posting pages, repartitioning small inputs so they can be parsed in parallel."""
    return repartition_small_scan(read_table(spark, data_dir, "posting_pages"))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan that would leave most cores idle during expensive per-row processing.

    Text compresses so well that a few splits can take minutes to process. Larger scans are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    plan = df._jdf.queryExecution().optimizedPlan()
    min_split_bytes = min(
        plan.conf().filesMaxPartitionBytes(), plan.conf().filesOpenCostInBytes()
    )
    has_few_splits = (
        2 * int(plan.stats().sizeInBytes()) <= parallelism * min_split_bytes
        and 2 * len(df.inputFiles()) <= parallelism
    )
    return df.repartition(parallelism) if has_few_splits else df


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream, oldest file first, without skipping old files.

    Each micro-batch reads all files that arrived since the previous one, up to ``files_per_batch`` if set.
    """
    file_format = _require_table_format(spark, data_dir, name)
    reader = (
        spark.readStream.format(file_format)
        .schema(schemas.TABLES[name])
        .options(maxFileAge=MAX_FILE_AGE)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A plain path must be a folder, whereas a glob may match a folder or a single file.
    return reader.load(f"{data_dir}/{{{name}}}.{file_format}", **FORMATS[file_format])


def read_document_export(spark: SparkSession, path: str) -> DataFrame:
    """Read postings from a document store's JSON Lines export, renaming ``date`` to ``post_date``.

    ``html`` is decoded from ``html_posting``, which is base64 text, either plain or in an Extended JSON ``$binary``.
    """
    schema = f"{schemas.POSTINGS.replace('post_date', 'date')}, html_posting string"
    encoded_html = F.col("html_posting")
    base64_payload = F.coalesce(
        *(
            F.get_json_object(encoded_html, json_path)
            for json_path in ("$.$binary.base64", "$.$binary")
        ),
        encoded_html,
    )
    return (
        spark.read.load(path, "json", schema, **FORMATS["json"])
        .withColumn(
            "html_posting",
            F.to_binary(
                F.when(encoded_html.startswith("{"), base64_payload).otherwise(
                    encoded_html
                ),
                F.lit("base64"),
            ),
        )
        .withColumnsRenamed({"date": "post_date", "html_posting": "html"})
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame the optimizer knows is empty, so joins and unions with it are optimized away."""
    return spark.createDataFrame([], schema).limit(0)


def read_metros(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``metros`` table, falling back to the built-in list if it does not exist."""
    metros = read_if_present(spark, data_dir, "metros")
    return default_metros(spark) if metros is None else metros


def default_metros(spark: SparkSession) -> DataFrame:
    cities, lats, lons = zip(*defaults.METROS)
    return spark.createDataFrame(
        pa.table({"ord": range(len(cities)), "city": cities, "lat": lats, "lon": lons})
    )


def _require_table_format(spark: SparkSession, data_dir: str, name: str) -> str:
    file_format = detect_table_format(spark, data_dir, name)
    if file_format is None:
        raise FileNotFoundError(f"There is no table {name} in {data_dir}.")
    return file_format
