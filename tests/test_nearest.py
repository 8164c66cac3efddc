"""Nearest-city search against a comparison of all pairs, on made-up places."""

import math
import random

from epiframe.operators.nearest import SIDES, nearby_pairs, nearest_city_search


def _km(a, b, c, d):
    a, b, c, d = map(math.radians, (a, b, c, d))
    h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(max(0.0, min(1.0, h))))


def _places(n, seed):
    r = random.Random(seed)
    return [(r.uniform(-90, 90), r.uniform(-180, 180)) for _ in range(n)]


def test_same_as_all_pairs(spark):
    cities = _places(150, 1) + [(0.0, 179.9), (10.0, 10.0), (10.0, 10.0), (89.9, 20.0)]
    points = _places(200, 2) + [(0.0, -179.9), (89.9, -160.0), (-90.0, 0.0), (10.0, 10.0), (95.0, 20.0), (5.0, 200.5)]
    c = spark.createDataFrame([(i, None, *p) for i, p in enumerate(cities)],
                              "city_id long, country string, lat double, lng double")
    p = spark.createDataFrame(points + points[:3] + [(None, 1.0)], "latitude double, longitude double")
    got = {(r.latitude, r.longitude): r for r in nearest_city_search(p, c, max_km=500.0).collect()}
    assert len(got) == len(points)
    for point in points:
        km, city = min((_km(*point, *place), i) for i, place in enumerate(cities))
        assert abs(got[point].distance_km - km) < 1e-6
        assert got[point].city_id == (city if km <= 500.0 else None)


def test_no_cities(spark):
    c = spark.createDataFrame([], "city_id long, country string, lat double, lng double")
    p = spark.createDataFrame([(1.0, 2.0)], "latitude double, longitude double")
    assert [tuple(r) for r in nearest_city_search(p, c).collect()] == [(1.0, 2.0, None, None, None)]


def test_first_search_compares_few_pairs(spark):
    places = _places(2000, 3)
    c = spark.createDataFrame([(i, None, *p) for i, p in enumerate(places)],
                              "city_id long, country string, lat double, lng double")
    p = spark.createDataFrame(places, "latitude double, longitude double")
    assert nearby_pairs(p, c, SIDES[0]).count() < 0.002 * len(places) ** 2
