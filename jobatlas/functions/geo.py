"""Planar coordinate helpers in raw degrees, with no longitude wrapping or geodesic correction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def planar_distance_sql(lat_delta: str, lon_delta: str) -> str:
    """Build a SQL expression for the Euclidean distance given latitude and longitude deltas.

    Returns a string rather than a ``Column`` so that distances to dozens of centres can be sent to Spark in one call.
    """
    return f"sqrt(({lat_delta}) * ({lat_delta}) + ({lon_delta}) * ({lon_delta}))"


def nan_to_null(col_name: str) -> Column:
    """Replace NaN with null in the column ``col_name``."""
    return F.nanvl(F.col(col_name), F.lit(None)).alias(col_name)


def has_coordinates() -> Column:
    """Check that neither ``latitude`` nor ``longitude`` is null or NaN."""
    return nan_to_null("latitude").isNotNull() & nan_to_null("longitude").isNotNull()


def has_valid_coordinates() -> Column:
    """Check that ``latitude`` and ``longitude`` are both in range. Never true for null or NaN."""
    return F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)


def grid_cell(cells_per_degree: Column | int) -> list[Column]:
    """Return the ``lat_cell`` and ``lon_cell`` indices of the grid cell containing a point."""
    return [
        F.floor(F.col("latitude") * cells_per_degree).cast("int").alias("lat_cell"),
        F.floor(F.col("longitude") * cells_per_degree).cast("int").alias("lon_cell"),
    ]
