"""Builders for small test tables. All postings, companies and URLs are synthetic."""

import os
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from jobatlas.sources.schemas import TABLES

START_TIME = datetime(2024, 7, 1, tzinfo=UTC)


def at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def date_text(epoch_seconds: int) -> str:
    return datetime.fromtimestamp(epoch_seconds, UTC).strftime(
        "%a, %d %b %Y %H:%M:%S GMT"
    )


def posting(
    jobkey, post_date=100, titles=("ml",), locations=("X",), label=None, **fields
) -> dict:
    return {
        "jobkey": jobkey,
        "url": f"https://jobs.example/{jobkey}",
        "post_date": float(post_date),
        "search_title": list(titles),
        "search_location": list(locations),
        "finished_processing": label is not None,
        "degree_classification": label,
        **fields,
    }


def hit(jobkey, post_date, jobtitle=None, **fields) -> dict:
    date_str = date_text(post_date) if isinstance(post_date, int) else post_date
    url = f"https://jobs.example/{jobkey}"
    return {
        "jobkey": jobkey,
        "jobtitle": jobtitle,
        "url": url,
        "post_date": date_str,
        **fields,
    }


def request(response_id, result_start=0, **fields) -> dict:
    search_params = {"run_id": 1, "title": "ml", "loc": "X", "loc_ord": 0}
    return {
        "response_id": response_id,
        **search_params,
        "result_start": result_start,
        "fetched_at": at(response_id),
        **fields,
    }


def search_page(response_id, result_start=0, results=(), **fields) -> dict:
    result_list = None if results is None else list(results)
    return request(
        response_id,
        result_start,
        **{"total_results": 1_000_000, "results": result_list, **fields},
    )


def fetch(fetch_id, jobkey, html, **fields) -> dict:
    body = html.encode() if isinstance(html, str) else html
    url = f"https://jobs.example/{jobkey}"
    return {
        "fetch_id": fetch_id,
        "url": url,
        "fetched_at": at(fetch_id),
        "http_status": 200,
        "html": body,
        **fields,
    }


def metro_rows(*centres) -> list[dict]:
    return [
        {"ord": i, "city": city, "lat": float(lat), "lon": float(lon)}
        for i, (city, lat, lon) in enumerate(centres)
    ]


def arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table. ``schema`` is a DDL string or an input table name. Missing fields default to null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(TABLES.get(schema, schema)))
    )


def table(spark, schema: str, rows):
    return spark.createDataFrame(arrow_table(schema, rows))


def write_input_file(data_dir, table_name: str, rows, days_old: int = 0) -> None:
    """Append a Parquet part file to a table. It gets the latest modification time unless backdated by ``days_old``."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    path = table_dir / f"part-{part_number:05d}.parquet"
    pq.write_table(arrow_table(table_name, rows), path)
    os.utime(path, (at(part_number - days_old * 86400).timestamp(),) * 2)
