"""Match points to the centres within a radius, exactly and without a cross join.

Points have ``latitude`` and ``longitude``; centres have the ``metros`` schema. A short list of centres
is inlined into one generated expression. A long one is indexed on a grid and joined to points by cell.
A centre is in range if its distance is strictly less than the radius, so null and NaN never match.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from jobatlas import defaults
from jobatlas.functions.constants import collection_literal
from jobatlas.functions.geo import planar_distance_sql
from jobatlas.operators import skew
from jobatlas.sources.scratch import materialize

# With many more centres than this, the generated method is too large for the JVM to compile.
MAX_INLINE_CENTRES = 40

# Finer cells reduce the number of nearest-centre candidates per point, but make the grid larger.
CELLS_PER_RADIUS = 8

# Pad cells slightly so that floating-point error cannot exclude a centre.
_HALF_CELL = 0.5 + 1e-6


def with_nearest(
    points: DataFrame,
    centres: DataFrame,
    radius: float = defaults.RADIUS,
    spread_by: Sequence[str] = ("jobkey",),
) -> DataFrame:
    """Add ``distance``, ``ord`` and ``closest_city`` of the nearest centre in range, or nulls if there is none.

    Ties are broken by lowest ``ord``. ``spread_by`` lists columns that identify a point, used to salt the join.
    """
    min_distance = F.array_min("_distances")
    index = F.array_position("_distances", F.col("distance")).cast("int") - 1
    return (
        _with_distances(points, centres, radius, spread_by, nearest_only=True)
        .withColumn("distance", F.when(min_distance < radius, min_distance))
        .withColumns(
            {"ord": F.get("_ords", index), "closest_city": F.get("_cities", index)}
        )
        .select(*points.columns, "distance", "ord", "closest_city")
    )


def with_centres_in_range(
    points: DataFrame,
    centres: DataFrame,
    radius: float = defaults.RADIUS,
    spread_by: Sequence[str] = ("jobkey",),
) -> DataFrame:
    """Add ``in_range``: an array of (distance, ord, city) for every centre in range, sorted by ``ord``."""

    def build_match(distance: Column, index: Column) -> Column:
        centre_fields = F.get("_ords", index).alias("ord"), F.get(
            "_cities", index
        ).alias("city")
        return F.when(
            distance < radius, F.struct(distance.alias("distance"), *centre_fields)
        )

    in_range = F.coalesce(
        F.array_compact(F.transform("_distances", build_match)), F.array()
    )
    point_distances = _with_distances(
        points, centres, radius, spread_by, nearest_only=False
    )
    return point_distances.select(*points.columns, in_range.alias("in_range"))


def legacy_choice(in_range: Column) -> Column:
    """Return the match that legacy reports selected, for comparison.

    Those reports treated a distance of 0 as "no match yet". A point exactly on a centre was therefore assigned
    to the nearest in-range centre later in the list, and kept the exact match only if there was none.
    """
    exact_match = F.array_max(F.filter(in_range, lambda match: match["distance"] == 0))
    later_matches = F.filter(
        in_range,
        lambda match: exact_match.isNull() | (match["ord"] > exact_match["ord"]),
    )
    return F.coalesce(F.array_min(later_matches), exact_match)


def _with_distances(
    points: DataFrame,
    centres: DataFrame,
    radius: float,
    spread_by: Sequence[str],
    nearest_only: bool,
) -> DataFrame:
    """Add ``_distances``, ``_ords`` and ``_cities`` arrays for each point's candidate centres, sorted by ``ord``."""
    if not 0 < radius < math.inf:
        raise ValueError(f"The radius must be a positive number, not {radius}.")
    first_centres = centres.orderBy("ord").limit(MAX_INLINE_CENTRES + 1).collect()
    if 0 < len(first_centres) <= MAX_INLINE_CENTRES:
        return _with_distances_brute_force(points, first_centres)
    if nearest_only:
        return _with_distances_grid_join(
            points,
            _find_candidate_centres(centres, radius),
            radius / CELLS_PER_RADIUS,
            spread_by,
        )
    return _with_distances_grid_join(
        points, _find_cells_in_radius(centres, radius, 1), radius, spread_by
    )


def _with_distances_brute_force(points: DataFrame, centres: list[Row]) -> DataFrame:
    distances_sql = ", ".join(
        planar_distance_sql(
            f"_lat - double('{centre.lat}')", f"_lon - double('{centre.lon}')"
        )
        for centre in centres
    )
    # Replace null with NaN to avoid null checks in the generated code.
    non_null_coords = {
        "_lat": F.coalesce("latitude", F.lit(math.nan)),
        "_lon": F.coalesce("longitude", F.lit(math.nan)),
    }
    return points.withColumns(non_null_coords).select(
        "*",
        # Exploding a one-element array stops predicate pushdown from inlining the whole expression into
        # downstream filters, which would make the generated method too large to compile and much slower.
        F.expr(f"explode(array(array({distances_sql})))").alias("_distances"),
        collection_literal([centre.ord for centre in centres], "array<bigint>").alias(
            "_ords"
        ),
        collection_literal([centre.city for centre in centres], "array<string>").alias(
            "_cities"
        ),
    )


def _with_distances_grid_join(
    points: DataFrame, cells: DataFrame, cell_size: float, spread_by: Sequence[str]
) -> DataFrame:
    sorted_centres = F.sort_array(F.collect_list(F.struct("ord", "city", "lat", "lon")))
    array_fields = {"_ords": "ord", "_cities": "city", "_lats": "lat", "_lons": "lon"}
    grid = cells.groupBy("_row", "_col").agg(
        *(sorted_centres[field].alias(name) for name, field in array_fields.items())
    )
    binned_points = points.withColumns(
        {
            "_row": F.rint(F.col("latitude") / cell_size),
            "_col": F.rint(F.col("longitude") / cell_size),
        }
    )
    distance_sql = planar_distance_sql("latitude - y", "longitude - x")
    return skew.salted_join(
        binned_points, materialize(grid), ["_row", "_col"], spread_by, "left"
    ).withColumn(
        "_distances", F.expr(f"zip_with(_lats, _lons, (y, x) -> {distance_sql})")
    )


def _find_cells_in_radius(
    centres: DataFrame, radius: float, cells_per_radius: int
) -> DataFrame:
    """Pair each centre with the cells in its radius, adding the distances to their nearest edge and farthest corner."""
    cell_size = radius / cells_per_radius
    steps = F.sequence(F.lit(-cells_per_radius - 1), F.lit(cells_per_radius + 1))
    half_size = cell_size * _HALF_CELL
    offsets = [
        f"abs({cell} * {cell_size}D - {coordinate})"
        for cell, coordinate in (("_row", "lat"), ("_col", "lon"))
    ]
    return (
        centres.withColumn("_row", F.explode(steps))
        .withColumn("_row", F.col("_row") + F.rint(F.col("lat") / cell_size))
        .repartition(centres.sparkSession.sparkContext.defaultParallelism, "_row")
        .withColumn("_col", F.explode(steps))
        .withColumn("_col", F.col("_col") + F.rint(F.col("lon") / cell_size))
        .withColumn(
            "near_edge",
            F.expr(
                planar_distance_sql(
                    *(f"greatest({x} - {half_size}D, 0)" for x in offsets)
                )
            ),
        )
        .withColumn(
            "far_corner",
            F.expr(planar_distance_sql(*(f"{x} + {half_size}D" for x in offsets))),
        )
        .filter(F.col("near_edge") < radius)
    )


def _find_candidate_centres(centres: DataFrame, radius: float) -> DataFrame:
    """For each cell, find the centres that could be nearest to some point in it."""
    unique_centres = centres.groupBy("lat", "lon").agg(
        F.min("ord").alias("ord"), F.min_by("city", "ord").alias("city")
    )
    return (
        _find_cells_in_radius(unique_centres, radius, CELLS_PER_RADIUS)
        .withColumn(
            "assured", F.min("far_corner").over(Window.partitionBy("_row", "_col"))
        )
        .filter(F.col("near_edge") <= F.col("assured"))
    )
