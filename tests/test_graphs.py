"""Connected components, co-occurrence and set cover, on inputs designed to exercise every optimization."""

import math
import random
from fractions import Fraction

import numpy as np
import pytest

from jobatlas.operators import cooccurrence, cover, provenance
from jobatlas.operators.components import with_component
from jobatlas.queries import places, places_sql
from tests import brute_force
from tests.builders import write_input_file, metro_rows, posting, table
from tests.compare import assert_matches_sql


def make_postings_from_lists(lists):
    return [
        posting(str(i), titles=items, locations=items) for i, items in enumerate(lists)
    ]


def make_mixed_length_lists(seed):
    """Generate item lists for disjoint regions in which none, some or all of the postings have a long list."""
    rng = random.Random(seed)
    lists = []
    for region in range(24):
        items = [f"{rng.random():.4f}-{region}-{i}" for i in range(rng.randint(12, 40))]
        for _ in range(rng.choice([0, 1, 2, 4, 9])):
            lists += [rng.sample(items, rng.randint(9, 12))] * rng.choice([1, 1, 2, 5])
        for _ in range(rng.choice([0, 10, 40, 150])):
            lists += [rng.sample(items, rng.choice([1, 1, 1, 1, 2, 3]))] * rng.choice(
                [1, 1, 3]
            )
    return lists


def test_components_of_long_chain_star_and_isolated_nodes(spark, hot_keys):
    chain = random.Random(0).sample(range(600), 600)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(700, 1000)),
        (650, 650),
    ]
    edges_df = table(
        spark, "a bigint, b bigint", [{"a": a, "b": b} for a, b in edges * 2]
    )
    components_df = with_component(spark.range(1000), "id", edges_df)
    assert dict(components_df.collect()) == brute_force.connected_components(
        range(1000), edges
    )


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize(
    "name", ["redundant_locations", "location_markets", "search_title_overlap"]
)
def test_long_lists_are_fully_counted(spark, tmp_path, hot_keys, name, seed):
    write_input_file(
        tmp_path, "postings", make_postings_from_lists(make_mixed_length_lists(seed))
    )
    assert_matches_sql(
        getattr(places, name)(spark, str(tmp_path)),
        getattr(places_sql, name.upper()),
        tmp_path,
    )


def test_huge_list_is_not_exploded_into_pairs(spark):
    # Generating all pairs would produce ten billion rows.
    all_locations = [f"{i:06d}" for i in range(100_000)]
    postings = table(
        spark,
        "postings",
        make_postings_from_lists(
            [all_locations, all_locations[:50_000], ["000007", "099999"]]
        ),
    )
    partners = {
        row.loc: (row.partner, row.n_shared)
        for row in provenance.redundant_locations(postings).collect()
    }
    assert [partners[loc] for loc in ("000000", "000007", "050000", "099999")] == [
        ("000001", 2),
        ("000000", 2),
        ("000000", 1),
        ("000007", 2),
    ]
    assert provenance.location_markets(postings).drop("loc").distinct().collect() == [
        ("000000", 100_000, 3)
    ]


def test_partially_overlapping_long_lists_generate_few_candidate_pairs(spark, calls_of):
    rng = random.Random(5)
    locations = [f"{i:04d}" for i in range(1000)]
    lists = [rng.sample(locations, 500) for _ in range(20)]
    incidence = np.array([np.isin(locations, items) for items in lists], int)
    shared_counts = incidence.T @ incidence - np.diag(incidence.sum(axis=0))
    postings = table(spark, "postings", make_postings_from_lists(lists))
    n_all_pairs = 20 * 500**2
    candidate_counts = calls_of(cooccurrence, "_meet", lambda pairs, *_: pairs.count())

    partners = [
        (row.partner, row.n_shared)
        for row in sorted(provenance.redundant_locations(postings).collect())
    ]
    assert partners == [
        (locations[counts.argmax()], counts.max()) for counts in shared_counts
    ]
    assert 0 < sum(candidate_counts) < n_all_pairs / 50

    for min_jaccard in (Fraction(1, 5), Fraction(4, 5)):
        candidate_counts.clear()
        union_counts = (
            np.add.outer(incidence.sum(axis=0), incidence.sum(axis=0)) - shared_counts
        )
        adjacency, market_ids = (
            shared_counts * min_jaccard.denominator
            >= union_counts * min_jaccard.numerator,
            np.arange(1000),
        )
        while (
            (
                min_ids := np.where(adjacency, market_ids, market_ids[:, None]).min(
                    axis=1
                )
            )
            < market_ids
        ).any():
            market_ids = min_ids
        actual = sorted(provenance.location_markets(postings, min_jaccard).collect())
        assert [row.market for row in actual] == [
            locations[market_id] for market_id in market_ids
        ]
        assert 0 < sum(candidate_counts) < n_all_pairs / 50


def make_dense_lists():
    rng = random.Random(3)
    weights = [1 / (i + 1) for i in range(30)]
    return [
        [str(item) for item in rng.choices(range(30), weights, k=rng.randint(1, 3))]
        for _ in range(3000)
    ]


@pytest.mark.parametrize(
    "lists, share",
    [
        pytest.param(make_mixed_length_lists(4), Fraction(9, 10), id="regions"),
        pytest.param(make_dense_lists(), Fraction(9, 10), id="everything overlaps"),
        pytest.param(
            [[f"{i}", f"{i + 1}"] for i in range(8)],
            Fraction(1),
            id="ties along a chain",
        ),
        pytest.param(
            [[f"{i:04d}", f"{i + 1:04d}"] for i in range(1000)],
            Fraction(9, 10),
            id="a long chain",
        ),
        pytest.param([[None], []], Fraction(9, 10), id="nothing to cover"),
    ],
)
def test_set_cover_matches_sequential_greedy_in_few_passes(
    spark, calls_of, lists, share
):
    passes = calls_of(cover, "_claims")
    selected = provenance.compute_location_cover(
        table(spark, "postings", make_postings_from_lists(lists)), share
    ).collect()
    assert sorted(row.loc for row in selected) == sorted(
        brute_force.greedy_cover(lists, share, cover.SLACK)
    )
    assert len(selected) <= math.ceil(
        Fraction(11, 10) * len(brute_force.greedy_cover(lists, share))
    )
    assert len(passes) <= 12


def test_hubs_merge_diagonally_adjacent_cells_transitively(spark, tmp_path):
    cells = [(i, -i) for i in range(-10, 30)] + [(50, 50), (50, 52)]
    points = [(y / 4 + 0.1, x / 4 + 0.1) for y, x in cells * 2 + [(50, 51)]]
    write_input_file(
        tmp_path,
        "postings",
        [posting(str(i), latitude=y, longitude=x) for i, (y, x) in enumerate(points)],
    )
    write_input_file(tmp_path, "metros", metro_rows(("far", 80, 80)))
    hubs = places.unlisted_hubs(spark, str(tmp_path))
    assert sorted(row[:4] for row in hubs.collect()) == [
        (-10, 10, 40, 80),
        (50, 50, 1, 2),
        (50, 52, 1, 2),
    ]
