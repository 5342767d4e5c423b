"""Validate the metro list against actual posting locations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobatlas import defaults
from jobatlas.functions import geo
from jobatlas.operators import selection
from jobatlas.operators.components import with_component
from jobatlas.operators.nearest import (
    legacy_choice,
    with_centres_in_range,
    with_nearest,
)
from jobatlas.sources.scratch import materialize

POINT_COLUMNS = ("latitude", "longitude")


def compare_with_legacy(
    postings: DataFrame, metros: DataFrame, radius: float = defaults.RADIUS
) -> DataFrame:
    """Compare each posting's nearest metro with the one assigned by legacy reports."""
    cities = with_centres_in_range(postings, metros, radius).select(
        "jobkey",
        legacy_choice(F.col("in_range"))["city"].alias("legacy_city"),
        F.array_min("in_range")["city"].alias("closest_city"),
    )
    return cities.withColumn(
        "differs", ~F.col("legacy_city").eqNullSafe(F.col("closest_city"))
    )


def compute_catchments(
    postings: DataFrame, metros: DataFrame, radius: float = defaults.RADIUS
) -> DataFrame:
    """Count each metro's in-range, shared and assigned postings, with the mean distance of those assigned."""
    is_assigned = F.col("ord") == F.col("winner")
    counts = (
        with_centres_in_range(postings, metros, radius)
        .withColumns(
            {"shared": F.size("in_range") > 1, "winner": F.array_min("in_range")["ord"]}
        )
        .select("shared", "winner", F.inline_outer("in_range"))
        .groupBy("ord")
        .agg(
            F.count("*").alias("n_in_range"),
            F.count_if("shared").alias("n_shared"),
            F.count_if(is_assigned).alias("n_assigned"),
            F.avg(F.when(is_assigned, F.col("distance"))).alias("mean_distance"),
        )
    )
    return (
        metros.select("ord", "city")
        .join(counts, "ord", "left")
        .fillna(0, ["n_in_range", "n_shared", "n_assigned"])
    )


def refit_centres(
    postings: DataFrame,
    metros: DataFrame,
    radius: float = defaults.RADIUS,
    iterations: int = 10,
) -> DataFrame:
    """Run radius-limited k-means, iteratively moving each centre to the centroid of its postings.

    A centre with no postings keeps its position. ``n_postings`` is the count from the last iteration.
    """
    points = materialize(
        postings.filter(geo.has_coordinates()).groupBy(*POINT_COLUMNS).count()
    )
    centroid_aggs = [
        F.expr("coalesce(sum(count * latitude) / sum(count), max(lat))").alias("lat"),
        F.expr("coalesce(sum(count * longitude) / sum(count), max(lon))").alias("lon"),
        F.expr("coalesce(sum(count), 0)").alias("n_postings"),
    ]
    centres = metros.withColumn("n_postings", F.lit(0).cast("bigint"))
    for _ in range(iterations):
        assigned = with_nearest(
            points, centres, radius, spread_by=POINT_COLUMNS
        ).filter("ord is not null")
        # Union the centres with their postings so that a centre with no postings is not dropped.
        clusters = assigned.unionByName(centres, allowMissingColumns=True)
        centres = materialize(
            clusters.groupBy(
                "ord", F.coalesce("city", "closest_city").alias("city")
            ).agg(*centroid_aggs)
        )
    return centres


def find_unlisted_hubs(
    postings: DataFrame,
    metros: DataFrame,
    radius: float = defaults.RADIUS,
    cells_per_degree: int = 4,
    density_divisor: int = 2000,
) -> DataFrame:
    """Find clusters of adjacent dense grid cells outside all metros, each identified by its minimum cell.

    A cell is dense if it has at least two postings and at least ``1 / density_divisor`` of all postings
    outside metros, so there are at most ``density_divisor`` dense cells.
    """
    unassigned = selection.filter_outside_metros(
        with_nearest(postings.filter(geo.has_valid_coordinates()), metros, radius)
    )
    cells = materialize(
        unassigned.groupBy(*geo.grid_cell(cells_per_degree)).agg(
            F.count("*").alias("n"),
            *(F.sum(name).alias(name) for name in POINT_COLUMNS),
        )
    )
    is_dense = (F.col("n") >= 2) & (
        F.col("n") * density_divisor >= (cells.agg(F.sum("n")).first()[0] or 0)
    )
    dense_cells = cells.filter(is_dense).withColumn(
        "cell", F.struct("lat_cell", "lon_cell")
    )

    # Checking four of the eight directions finds each adjacent pair exactly once.
    neighbours = [
        F.struct(
            (F.col("lat_cell") + lat_offset).alias("lat_cell"),
            (F.col("lon_cell") + lon_offset).alias("lon_cell"),
        )
        for lat_offset, lon_offset in ((0, 1), (1, -1), (1, 0), (1, 1))
    ]
    edges = dense_cells.select(
        "cell", F.explode(F.array(*neighbours)).alias("neighbour")
    ).join(
        dense_cells.select(F.col("cell").alias("neighbour")), "neighbour", "left_semi"
    )
    return (
        with_component(dense_cells, "cell", edges)
        .groupBy("component.lat_cell", "component.lon_cell")
        .agg(
            F.count("*").cast("int").alias("n_cells"),
            F.sum("n").alias("n_postings"),
            *((F.sum(name) / F.sum("n")).alias(name) for name in POINT_COLUMNS),
        )
    )
