"""The default search locations, built from the gazetteer once and cached as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobatlas import defaults
from jobatlas.plans.workspace import Workspace
from jobatlas.sources import files, schemas
from jobatlas.sources.gazetteer import (
    CSV_DIALECT,
    get_country_locations,
    parse_gazetteer,
)

_CACHE_CSV_OPTIONS = {
    **CSV_DIALECT,
    "header": "true",
    "quoteAll": "true",
    "multiLine": "true",
    "lineSep": "\n",
}


def load_default_locations(
    workspace: Workspace,
    gazetteer_lines: DataFrame | None,
    refresh: bool = False,
    country: str = defaults.COUNTRY,
) -> DataFrame:
    """Load the cached (``loc_ord``, ``loc``) rows for a country.

    The gazetteer is read, and its rejected lines are quarantined, only on a cache miss or when
    ``refresh`` is set.
    """
    cache = workspace.folder(f"locations/{files.safe_folder_name(country)}")
    if refresh or cache.latest() is None:
        if gazetteer_lines is None:
            raise FileNotFoundError("Building the default locations needs a gazetteer.")
        gazetteer = parse_gazetteer(gazetteer_lines)
        workspace.rejected_lines.replace(gazetteer.filter(F.col("fault").isNotNull()))
        with cache.new_version() as path:
            get_country_locations(gazetteer, country).write.options(
                **_CACHE_CSV_OPTIONS
            ).csv(path)
    return (
        workspace.spark.read.schema(schemas.LOCATIONS)
        .options(**_CACHE_CSV_OPTIONS)
        .csv(cache.latest())
    )
