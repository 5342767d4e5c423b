"""Tests for nearest-centre matching using an inlined list or a grid join."""

import math
import random

import pytest

from jobatlas.operators import metros, nearest
from jobatlas.sources.tables import default_metros
from tests.builders import metro_rows, posting, table

# Each case is (point, nearest built-in metro, metro assigned by legacy reports).
BUILT_IN_METRO_CASES = [
    ((47.6, -122.3), "seattle, WA", "seattle, WA"),
    ((37.78, -122.42), "San Francisco, CA ", "San Francisco, CA "),
    ((37.773972, -122.431297), "San Francisco, CA ", "Oakland, CA"),
    ((37.279518, -121.867905), "San Jose, CA", "Oakland, CA"),
    ((37.80437, -122.2708), "Oakland, CA", "Oakland, CA"),
    ((44.0, -110.0), None, None),
    ((math.nan, math.nan), None, None),
    ((47.6, None), None, None),
]


@pytest.fixture(params=["inline", "broadcast grid", "salted grid"])
def method(request, monkeypatch):
    if request.param != "inline":
        monkeypatch.setattr(nearest, "MAX_INLINE_CENTRES", 0)
    if request.param == "salted grid":
        request.getfixturevalue("hot_keys")


def make_points_df(spark, coordinates):
    rows = [
        posting(f"{i:04d}", latitude=lat, longitude=lon)
        for i, (lat, lon) in enumerate(coordinates)
    ]
    return table(spark, "postings", rows)


def test_built_in_metros(spark, method):
    cities = metros.compare_with_legacy(
        make_points_df(spark, [case[0] for case in BUILT_IN_METRO_CASES]),
        default_metros(spark),
    )
    assert [
        (row.closest_city, row.legacy_city) for row in sorted(cities.collect())
    ] == [case[1:] for case in BUILT_IN_METRO_CASES]


@pytest.mark.parametrize("radius", [1.0, 0.3])
def test_matches_brute_force_search(spark, method, radius):
    rng = random.Random(radius)

    def random_point():
        # Multiples of 1/16 produce exact ties, distances equal to the radius and points on cell boundaries.
        return tuple(
            float(
                rng.choice(
                    [rng.randint(-40, 40) / 16, rng.randint(-2, 2), rng.uniform(-3, 3)]
                )
            )
            for _ in "yx"
        )

    centres = [random_point() for _ in range(30)]
    coordinates = (
        [random_point() for _ in range(2000)]
        + centres
        + [(1e300, 0.0), (math.inf, 0.0), (-0.0, -0.0)]
    )
    centres_df = table(
        spark, "metros", metro_rows(*(("city", *centre) for centre in centres))
    )

    def find_centres_in_range(y, x):
        distances = (
            math.sqrt((y - lat) * (y - lat) + (x - lon) * (x - lon))
            for lat, lon in centres
        )
        return sorted(
            (distance, i) for i, distance in enumerate(distances) if distance < radius
        )

    result_df = nearest.with_nearest(
        make_points_df(spark, coordinates), centres_df, radius
    )
    result_df = nearest.with_centres_in_range(result_df, centres_df, radius)
    rows = sorted(result_df.select("jobkey", "distance", "ord", "in_range").collect())
    for row, point in zip(rows, coordinates, strict=True):
        expected = find_centres_in_range(*point)
        assert sorted(match[:2] for match in row.in_range) == expected
        assert (row.distance, row.ord) == min(expected, default=(None, None))


def test_closest_city_is_null_without_centres(spark):
    result_df = nearest.with_nearest(
        make_points_df(spark, [(0.0, 0.0)]), table(spark, "metros", [])
    )
    assert [row.closest_city for row in result_df.collect()] == [None]


def test_radius_must_be_positive(spark):
    with pytest.raises(ValueError):
        nearest.with_nearest(make_points_df(spark, []), default_metros(spark), 0)
