"""Parse the JSON bodies of raw search responses.

Spark reads a non-string value into a string field as its JSON text, so it cannot distinguish 5 from "5".
Every string in a body, including keys, is therefore prefixed with a marker before parsing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MALFORMED_MESSAGE = "malformed response body"

_STRING_MARKER = "="
_STRING_TAIL_PATTERN = r'(?s)((?:[^"\\]++|\\.)*+"?)'

_HIT_FIELDS = [
    _STRING_MARKER + name
    for name in "jobkey jobtitle url date latitude longitude company snippet".split()
]
_HIT_SCHEMA = f"struct<{', '.join(f'`{name}`: string' for name in _HIT_FIELDS)}>"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_responses(
    raw_responses: DataFrame, include_extra_fields: bool = False
) -> DataFrame:
    """Parse raw responses into search pages, with an ``outcome`` of 'ok', 'error' or 'malformed'.

    A body is malformed unless it is a single JSON object whose ``error``, ``totalResults`` and
    ``results`` are absent, null or of the expected type. A malformed response becomes an empty
    failed page, so it ends its search like any other error. Only malformed responses retain
    ``body_json``. Within a hit, values of the wrong type become null. With ``include_extra_fields``,
    each hit also gets ``extra_json``, a JSON object of all its unknown fields.
    """
    parsed_df = raw_responses.withColumn("json", _parse_body(_HIT_SCHEMA))
    body = F.get("json.items", 0)
    error = body[f"{_STRING_MARKER}error"]
    total = body[f"{_STRING_MARKER}totalResults"]
    is_valid = (
        F.col("json.corrupt").isNull()
        & F.get("json.items", 1)["end"]
        & body.isNotNull()
        & (error.isNull() | error.startswith(_STRING_MARKER))
        & (total.isNull() | total.try_cast("int").isNotNull())
    )
    results = F.transform(body[f"{_STRING_MARKER}results"], _parse_hit)
    if include_extra_fields:
        field_maps = F.get(_parse_body("map<string, string>")["items"], 0)[
            f"{_STRING_MARKER}results"
        ]
        results = F.zip_with(
            results,
            field_maps,
            lambda hit, field_map: hit.withField(
                "extra_json", _extract_unknown_fields(field_map)
            ),
        )
    return parsed_df.withColumns(
        {
            "total_results": F.when(is_valid, total.try_cast("int")),
            "error_message": F.when(is_valid, _extract_string(error)).otherwise(
                MALFORMED_MESSAGE
            ),
            "results": F.when(is_valid, results),
            "outcome": F.when(is_valid & error.isNull(), "ok")
            .when(is_valid, "error")
            .otherwise("malformed"),
            "body_json": F.when(is_valid, None).otherwise(F.col("body_json")),
        }
    ).drop("json")


def _parse_body(hit_type: str) -> Column:
    """Parse the body as the first element of an ``items`` array, followed by an ``end`` sentinel.

    Spark stops reading after one JSON value, so trailing text would go undetected. The body is exactly one
    value if the second element is the sentinel. A body cannot forge it, because its key has no string marker.
    """
    marked_json = F.regexp_replace(
        "body_json", f'"{_STRING_TAIL_PATTERN}', f'"{_STRING_MARKER}$1'
    )
    wrapped_json = F.concat(F.lit('{"items":['), marked_json, F.lit(',{"end":true}]}'))
    item_fields = f"`{_STRING_MARKER}error`: string, `{_STRING_MARKER}totalResults`: string, `{_STRING_MARKER}results`: array<{hit_type}>, end: boolean"
    return F.from_json(
        wrapped_json,
        f"items array<struct<{item_fields}>>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )


def _parse_hit(result: Column) -> Column:
    jobkey, jobtitle, url, date, latitude, longitude, company, snippet = (
        result[name] for name in _HIT_FIELDS
    )
    fields = F.struct(
        _extract_string(jobkey).alias("jobkey"),
        _extract_string(jobtitle).alias("jobtitle"),
        _extract_string(url).alias("url"),
        _extract_string(date).alias("post_date"),
        latitude.try_cast("double").alias("latitude"),
        longitude.try_cast("double").alias("longitude"),
        _extract_string(company).alias("company"),
        _extract_string(snippet).alias("snippet"),
    )
    return F.when(result.isNotNull(), fields)


def _extract_string(value: Column) -> Column:
    return F.when(value.startswith(_STRING_MARKER), F.substr(value, F.lit(2)))


def _extract_unknown_fields(field_map: Column) -> Column:
    def to_json_string(text: Column) -> Column:
        return F.btrim(F.to_json(F.array(text)), F.lit("[]"))

    def serialize_entry(entry: Column) -> Column:
        value = F.coalesce(entry["value"], F.lit("null"))
        return F.concat_ws(
            ":",
            to_json_string(entry["key"]),
            F.when(value.startswith(_STRING_MARKER), to_json_string(value)).otherwise(
                value
            ),
        )

    unknown_entries = F.filter(
        F.map_entries(field_map), lambda entry: ~entry["key"].isin(_HIT_FIELDS)
    )
    marked_json = F.concat(
        F.lit("{"),
        F.concat_ws(",", F.transform(unknown_entries, serialize_entry)),
        F.lit("}"),
    )
    return F.regexp_replace(
        marked_json, f'"{_STRING_MARKER}{_STRING_TAIL_PATTERN}', '"$1'
    )
