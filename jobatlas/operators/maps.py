"""Data for degree maps: individual points, grid cells, or a weighted sample."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobatlas.functions import geo
from jobatlas.functions.degrees import degree_color
from jobatlas.operators import selection, skew

LABEL = "degree_classification"
POINT_COLUMNS = ("jobkey", LABEL, "latitude", "longitude")


def map_points(postings: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one coloured point per posting, with its job title as hover text and any ``extra_cols``."""
    return postings.select(
        *POINT_COLUMNS,
        "jobtitle",
        degree_color(F.col(LABEL)).alias("color"),
        *extra_cols,
    )


def outside_points(located_postings: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one coloured point per posting that is outside every metro's radius."""
    return map_points(
        selection.filter_outside_metros(located_postings), *extra_cols
    ).drop("jobtitle")


def map_grid(postings: DataFrame, resolutions: Sequence[int] = (1, 4, 16)) -> DataFrame:
    """Aggregate labelled postings into square grid cells at each of the ``resolutions``, in cells per degree."""
    cells = (
        selection.filter_labelled(postings)
        .filter(geo.has_valid_coordinates())
        .withColumn("cells_per_degree", F.explode(F.lit(list(resolutions))))
        .groupBy("cells_per_degree", *geo.grid_cell(F.col("cells_per_degree")), LABEL)
        .agg(
            F.count("*").alias("n_postings"),
            *(F.avg(name).alias(name) for name in ("latitude", "longitude")),
        )
    )
    cell_keys = ["cells_per_degree", "lat_cell", "lon_cell"]
    cell_total = F.sum("n_postings").over(Window.partitionBy(*cell_keys))
    return cells.select(
        *cell_keys,
        LABEL,
        "n_postings",
        cell_total.alias("cell_total"),
        "latitude",
        "longitude",
    )


def sample_points(
    postings: DataFrame, per_label: int = 500, seed: int = 0
) -> DataFrame:
    """Sample points uniformly within each label, with a ``weight`` that scales the sample to the population.

    Selects the points with the smallest key hashes, so the sample is independent of row order
    and partitioning.
    """
    points = (
        selection.filter_labelled(postings)
        .filter(geo.has_coordinates())
        .select(*POINT_COLUMNS)
    )
    hash_order = [F.xxhash64("jobkey", F.lit(seed)), "jobkey"]
    sampled = skew.top_k_per_group(points, [LABEL], hash_order, per_label)
    weight = F.col("count") / F.least("count", F.lit(per_label))
    return sampled.join(points.groupBy(LABEL).count(), LABEL).select(
        *POINT_COLUMNS, weight.alias("weight")
    )
