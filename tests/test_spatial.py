"""Tests for spatial joins against brute-force pairwise distances."""

import math
import random
from collections import Counter

import pytest

from spokehouse.operators.spatial import find_nearest_site, join_sites_within_radius
from tests.support import to_multiset, create_df

POINT_SCHEMA = "point bigint, latitude double, longitude double"
SITE_SCHEMA = "site bigint, site_latitude double, site_longitude double"


def generate_clustered_points(seed, count):
    """Yield points in dense and sparse clusters around New York, the antimeridian and the North Pole."""
    rng = random.Random(seed)
    for point_id in range(count):
        latitude, longitude = rng.choice(
            [(40.75, -73.98), (-16.5, 180.0), (89.999, 0.0)]
        )
        stddev = rng.choice([0.0003, 0.003, 0.1, 60])
        latitude = min(90.0, max(-90.0, rng.gauss(latitude, stddev)))
        yield point_id, latitude, (rng.gauss(longitude, stddev) + 180) % 360 - 180


def haversine_metres(point, site):
    lat1, lon1, lat2, lon2 = map(math.radians, (*point[1:], *site[1:]))
    sin_half_dlat = math.sin((lat2 - lat1) / 2)
    sin_half_dlon = math.sin((lon2 - lon1) / 2)
    return 12_742_000 * math.asin(
        math.sqrt(sin_half_dlat**2 + math.cos(lat1) * math.cos(lat2) * sin_half_dlon**2)
    )


@pytest.mark.parametrize("site_count", [1, 12, 1500])
def test_finds_nearest_site_at_any_distance(spark, site_count):
    points = list(generate_clustered_points(1, 800))
    sites = list(generate_clustered_points(2, site_count))
    result_df = find_nearest_site(
        create_df(spark, POINT_SCHEMA, points),
        create_df(spark, SITE_SCHEMA, sites),
        "point",
        "site",
    )
    rows = sorted(result_df.collect())
    assert len(rows) == len(points)
    for point, row in zip(points, rows):
        min_distance = pytest.approx(
            min(haversine_metres(point, site) for site in sites), abs=1e-6
        )
        assert (
            row.distance_m == min_distance
            and haversine_metres(point, sites[row.site]) == min_distance
        )


def test_ties_break_by_lowest_id_and_invalid_coordinates_are_unmatched(spark):
    points = [(1, 1.0, 0.0), (2, 0.0, 0.0), (3, math.nan, 1.0), (4, None, 1.0)]
    sites = [
        (9, 1.0, 0.5),
        (7, 1.0, 0.5),
        (5, 1.0, -0.5),
        (1, 0.0, 0.0),
        (2, math.inf, 0.0),
    ]
    result_df = find_nearest_site(
        create_df(spark, POINT_SCHEMA, points),
        create_df(spark, SITE_SCHEMA, sites),
        "point",
        "site",
    )
    assert dict(result_df.drop("distance_m").collect()) == {
        1: 5,
        2: None,
        3: None,
        4: None,
    }


@pytest.mark.parametrize("radius", [30, 250, 900_000])
def test_radius_join_returns_each_matching_pair_once(spark, radius):
    points = list(generate_clustered_points(1, 300))
    sites = list(generate_clustered_points(2, 300))
    result_df = join_sites_within_radius(
        create_df(spark, POINT_SCHEMA, points),
        create_df(spark, SITE_SCHEMA, sites),
        radius,
    )
    expected = Counter(
        (*p, *s) for p in points for s in sites if haversine_metres(p, s) <= radius
    )
    assert expected and to_multiset(result_df) == expected
