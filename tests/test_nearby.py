"""Neighbours against a comparison of all pairs, on rows made up for the test."""

import math
import random

import pytest

from reviewscope.operators.nearby import nearby_businesses


def distance(a, b):
    (lat, lon), (lat2, lon2) = ([math.radians(x) for x in place] for place in (a, b))
    h = math.sin((lat - lat2) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon - lon2) / 2) ** 2
    return 2 * 6371.0088 * math.asin(math.sqrt(min(1, h)))


def brute_force(places, stars, radius, k):
    found = {}
    for a in places:
        near = [(-stars[b], b, min(distance(p, q) for p in places[a] for q in places[b])) for b in places if b != a and b in stars]
        for position, (rating, b, apart) in enumerate(sorted(x for x in near if x[2] <= radius)[:k]):
            found[a, position + 1] = (b, -rating, pytest.approx(apart, abs=1e-6))
    return found


@pytest.mark.parametrize("k", [1, 4])
def test_neighbours_equal_brute_force(spark, k):
    rng = random.Random(k)
    centres = [(89.9, 0.0), (-89.95, 77.0), (0.0, 179.9), (0.1, -179.8), (48.0, 11.0)]
    rows = []
    for n in range(260):  # most of them in one crowded place
        lat, lon = centres[min(n // 15, 4)]
        wide = rng.choice([0.001, 0.3, 1.0]) if n >= 60 else 0.5
        place = (max(-90.0, min(90.0, lat + rng.uniform(-wide, wide))), (lon + rng.uniform(-wide, wide) * (30 if abs(lat) > 80 else 1) + 180) % 360 - 180)
        rows.append((f"b{n % 240:03}", *place))
    stars = {f"b{n:03}": float(rng.randrange(1, 6)) for n in range(240) if n % 7}
    places = {}
    for name, *place in rows:
        places.setdefault(name, []).append(place)
    odd = [("b000", None, 1.0), ("x", 91.0, 0.0), ("y", 0.0, float("nan")), (None, 48.0, 11.0), rows[0]]
    businesses = spark.createDataFrame(rows + odd, "business_id string, latitude double, longitude double")
    reviews = spark.createDataFrame([*stars.items(), ("b000", None), (None, 5.0)], "business_id string, stars double")
    found = {(r.business_id, r.position): (r.other_business_id, r.avg_stars, r.distance_km) for r in nearby_businesses(reviews, businesses, 50.0, k).collect()}
    assert found == brute_force(places, stars, 50.0, k)
