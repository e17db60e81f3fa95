"""The nearest hotels against a comparison of every hotel with every other."""

from __future__ import annotations

import math
import random

from lodgeflow.operators.neighbours import nearest_hotels

HOTELS = "name_key string, city string, latitude double, longitude double, rate_usd double"


def kilometres(a, b):
    lat1, lon1, lat2, lon2 = map(math.radians, (a[2], a[3], b[2], b[3]))
    half_chord = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(half_chord, 1)))


def check(spark, hotels):
    found = {}
    for r in nearest_hotels(spark.createDataFrame(hotels, HOTELS)).collect():
        found.setdefault((r.name_key, r.city), {})[r.position] = r
    rates = {h[:2]: h[4] for h in hotels}
    valid = [h for h in hotels if h[2] is not None and h[3] is not None and abs(h[2]) <= 90 and abs(h[3]) <= 180]
    assert found.keys() == ({h[:2] for h in valid} if len(valid) > 1 else set())
    for hotel in valid if len(valid) > 1 else []:
        expected = sorted((kilometres(hotel, other), *other[:2]) for other in valid if other is not hotel)[:5]
        rows = found[hotel[:2]]
        assert sorted(rows) == list(range(1, len(expected) + 1))
        for position, (distance, *_) in enumerate(expected, 1):
            r = rows[position]
            assert math.isclose(r.distance_km, distance, rel_tol=1e-9, abs_tol=1e-6)
            assert (r.rate_usd, r.neighbour_rate_usd) == (hotel[4], rates[r.neighbour_name_key, r.neighbour_city])
        at_same_place = [tuple(e[1:]) for e in expected if e[0] == 0]
        assert [(rows[i + 1].neighbour_name_key, rows[i + 1].neighbour_city) for i in range(len(at_same_place))] == at_same_place


def test_crowded_and_lonely_hotels(spark):
    """A dense town, hotels just outside it, the poles, both sides of the date line, and one place with many hotels."""
    rng = random.Random(5)
    places = [(6.9 + rng.gauss(0, 0.01), 79.8 + rng.gauss(0, 0.01)) for _ in range(250)]
    places += [(6.9 + rng.uniform(-2, 2), 79.8 + rng.uniform(-2, 2)) for _ in range(40)]
    places += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(40)]
    places += [(90.0, 0.0), (-90.0, 12.0), (89.9, 170.0), (1.0, 180.0), (1.0, -180.0), (1.0, -179.99), (0.0, 0.0), (-0.0, 0.0)]
    places += [(7.5, 80.5)] * 60 + [(91.0, 0.0), (0.0, 181.0), (None, 1.0), (1.0, None), (float("nan"), 0.0)]
    check(spark, [(f"h{i % 300:03}", "ab"[i // 300], *place, float(i) if i % 3 else None) for i, place in enumerate(places)])


def test_few_hotels(spark):
    some = [("a", "x", 1.0, 1.0, 5.0), ("a", "y", 1.0, 1.0, None), ("b", "x", -60.0, -170.0, 7.0)]
    for n in range(4):
        check(spark, some[:n])
