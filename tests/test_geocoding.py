from decimal import Decimal

import numpy as np
import pytest

from cabledger.reports import geocoding
from cabledger.reports.borders import geocode_pickups_by_polygon
from cabledger.reports.queries import pickup_places
from cabledger.sources.tables import load_places
from cabledger.sql import with_shared_views
from tests.awkward import make_places_table
from tests.compare import assert_same_rows, run_sql
from tests.rows import count_values, trip, make_trips_df


@pytest.mark.parametrize("spread", [0.4, 30])
def test_pickups_within_city_bounds_match_nearest_centre(spark, spread):
    # The places are synthetic. With the larger spread, nearly all are far outside the city bounds.
    rng = np.random.default_rng(0)
    centres = (rng.uniform(-spread, spread, (600, 2)) + (-73.95, 40.7)).round(3)
    city_bounds = [(-74.3, 40.4), (-73.6, 41.0)]
    points = np.vstack([rng.uniform(*city_bounds, (3_000, 2)).round(3), city_bounds])
    trips = make_trips_df(
        spark, *(trip(pickup_longitude=x, pickup_latitude=y) for x, y in points)
    )
    geocoded = geocoding.geocode_pickups_by_nearest_centre(
        trips, spark.createDataFrame(make_places_table(centres))
    ).collect()
    assert len(geocoded) == len(points)
    for ride in geocoded:
        offsets = centres[::-1] - (
            float(ride.pickup_longitude),
            float(ride.pickup_latitude),
        )
        squared_distances = (
            ((offsets * 1e3).round().astype(int) * (76, 100)) ** 2
        ).sum(axis=1)
        assert ride.place_id == squared_distances.argmin() + 1
        assert ride.centre_miles == pytest.approx(
            69 * squared_distances.min() ** 0.5 / 1e5
        )


def test_place_is_null_outside_city_bounds_or_with_empty_places_table(spark):
    points = [
        (-73.6, 41),
        (-73.599999, 41),
        (-74, 40.399999),
        (40.75, -73.98),
        (0, 0),
        (None, 41),
    ]
    trips = make_trips_df(
        spark, *(trip(pickup_longitude=x, pickup_latitude=y) for x, y in points)
    )
    places = spark.createDataFrame(make_places_table([(0, 0), (0, 0)]))
    assert count_values(
        geocoding.geocode_pickups_by_nearest_centre(trips, places), "place_id"
    ) == {1: 1, None: 5}
    unmatched = geocoding.geocode_pickups_by_nearest_centre(trips, places.limit(0))
    assert count_values(unmatched, "place_id", "place", "borough", "centre_miles") == {
        (None,) * 4: 6
    }


def ring_contains_point(ring, x, y):
    """Return whether the point is inside the ring (odd winding number) or on its boundary."""
    offsets = ring - (x, y)
    next_offsets = np.roll(offsets, -1, axis=0)
    cross = offsets[:, 0] * next_offsets[:, 1] - offsets[:, 1] * next_offsets[:, 0]
    dot = (offsets * next_offsets).sum(axis=1)
    winding_number = round(np.arctan2(cross, dot).sum() / (2 * np.pi))
    return ((cross == 0) & (dot <= 0)).any() or winding_number % 2 == 1


def test_rides_match_first_containing_polygon(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rings = {}
    for place in sorted(load_places(spark, data_dir).collect()):
        valid_vertices = (
            vertex
            for vertex in place.border or []
            if vertex and None not in tuple(vertex)
        )
        scaled_vertices = [
            [int(degrees * 10**6) for degrees in vertex] for vertex in valid_vertices
        ]
        if len(set(map(tuple, scaled_vertices))) >= 3:
            rings[place.place_id] = np.array(scaled_vertices)
    bboxes = {
        place_id: (*ring.min(axis=0), *ring.max(axis=0))
        for place_id, ring in rings.items()
    }
    geocoded = pickup_places(spark, data_dir).toArrow()
    rides = run_sql(with_shared_views("FROM merged_table"), data_dir)
    assert_same_rows(geocoded.select(rides.column_names), rides)
    assert geocoded["place_id"].null_count < geocoded.num_rows / 2
    for ride in geocoded.to_pylist():
        x, y = (
            int(ride[f"pickup_{axis}"] * 10**6) for axis in ("longitude", "latitude")
        )
        candidate_ids = (
            i
            for i, (x0, y0, x1, y1) in bboxes.items()
            if x0 <= x <= x1 and y0 <= y <= y1
        )
        assert ride["place_id"] == next(
            (i for i in candidate_ids if ring_contains_point(rings[i], x, y)), None
        )


def test_boundary_points_and_concave_overlapping_and_invalid_polygons(spark):
    # The places are synthetic. Vertices are offsets from (1, 1) in hundredths of a degree.
    polygons = {
        1: [(1, 0), (2, 0), (2, 1), (1, 1), (1, 0)],
        2: [(0, 0), (0, 4), (None, 9), (2, 2), (4, 4), (4, 0)],
        3: [(4, 0), (6, 0), (4, 4)],
        4: [(7, 7), (8, 8)],
        5: None,
    }

    def to_degrees(hundredths):
        return None if hundredths is None else 1 + Decimal(str(hundredths)) / 100

    places = spark.createDataFrame(
        [
            (i, "", None, ring and [tuple(map(to_degrees, vertex)) for vertex in ring])
            for i, ring in polygons.items()
        ],
        "place_id long, place string, borough string, "
        "border array<struct<longitude: decimal(9,6), latitude: decimal(9,6)>>",
    )
    expected = {
        (1.5, 0.5): 1,
        (2, 1): 1,
        (1, 2): 2,
        (2, 2): 2,
        (2, 3): None,
        (4, 1): 2,
        (5, 2): 3,
    }
    expected |= {(5.0001, 2): None, (7, 7): None, (-1, 4): None}
    trips = [
        trip(rate_code=i, pickup_longitude=to_degrees(x), pickup_latitude=to_degrees(y))
        for i, (x, y) in enumerate(expected)
    ]
    geocoded = geocode_pickups_by_polygon(make_trips_df(spark, *trips), places)
    assert set(count_values(geocoded, "rate_code", "place_id")) == set(
        enumerate(expected.values())
    )
