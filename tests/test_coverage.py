"""Coverage, nearest-site and standing operators on small hand-built tables."""

from __future__ import annotations

import math
import random

from bandscope.operators.coverage import coverage_gap, funded_overlap, largest_providers
from bandscope.operators.nearest import EARTH_RADIUS_KM, nearest_site
from bandscope.operators.standing import share_below

OFFER = (
    "state_usps string, location_id long, provider_id long, brand_name string, technology_label string, "
    "max_advertised_download_speed double, max_advertised_upload_speed double"
)


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_gap_locations_are_funded_excluded_or_open(spark):
    offers = spark.createDataFrame(
        [
            ("AR", 1, 7, "A", "Fiber", 100.0, 20.0),  # served
            ("AR", 2, 7, "A", "Fiber", 100.0, 19.0),  # the two speeds must come from one filing
            ("AR", 2, 8, "B", "Cable", 90.0, 20.0),
            ("AR", 3, 8, "B", "Cable", None, 20.0),
            ("AR", 4, 8, "B", "Cable", 10.0, 1.0),
            ("TX", 1, 8, "B", "Cable", 10.0, 1.0),  # served in AR, not here
        ],
        OFFER,
    )
    ids = "location_id long"
    funded = spark.createDataFrame([(2,), (2,)], ids)
    excluded = spark.createDataFrame([(2,), (3,), (None,)], ids)
    allocations = spark.createDataFrame([("AR", 100.0)], "state_usps string, amount double")
    awards = spark.createDataFrame([("AR", 50.0)], "state_usps string, provisional_award_usd double")
    assert rows(coverage_gap(offers, funded, excluded, allocations, awards), "state_usps") == [
        ("AR", 4, 3, 1, 1, 1, 75.0, 100.0, 50.0, 33.33, 16.67),
        ("TX", 1, 1, 0, 0, 1, 100.0, None, None, None, None),
    ]


def test_overlap_splits_dollars_over_location_rows(spark):
    projects = spark.createDataFrame(
        [("p", "AR", 90.0), ("q", "AR", None), ("r", "TX", 5.0)], "project_id string, state string, bead_support double"
    )
    locations = spark.createDataFrame(
        [("p", 1, 50), ("p", 1, 50), ("p", 2, 50), ("q", 3, 61), ("gone", 1, 50)],
        "project_id string, location_id long, technology int",
    )
    offers = spark.createDataFrame(
        [
            ("TX", 1, 7, "A", "LEO Satellite", 200.0, 20.0),
            ("TX", 3, 7, "A", "LEO Satellite", 200.0, 20.0),
            ("TX", 3, 7, "A", "Fiber", 200.0, 20.0),
        ],
        OFFER,
    )
    assert rows(funded_overlap(projects, locations, offers), "technology_label") == [
        ("AR", "Fiber", 2, 1, 1, 90.0, 60.0),
        ("AR", "LEO Satellite", 1, 1, 0, 0.0, 0.0),
    ]


def test_largest_provider_breaks_ties_and_compares_names(spark):
    offers = spark.createDataFrame(
        [
            ("AR", 1, 9, "Big  Net", "Fiber", 1.0, 1.0),
            ("AR", 2, 9, "Acme", "Fiber", 1.0, 1.0),
            ("AR", 1, 4, "Low", "Cable", 1.0, 1.0),
            ("AR", 1, 5, "High", "Cable", 1.0, 1.0),
            ("AR", 3, 5, "High", "LEO Satellite", 1.0, 1.0),
        ],
        OFFER,
    )
    researched = spark.createDataFrame([("AR", "Fiber", " big net ")] * 2, "state_usps string, technology string, provider string")
    assert rows(largest_providers(offers, researched), "technology_label") == [
        ("AR", "Cable", 4, "Low", 1, 33.3, None, None),
        ("AR", "Fiber", 9, "Acme", 2, 66.7, " big net ", True),
    ]


def test_nearest_site_equals_a_full_search(spark):
    draw = random.Random(5)

    def place():
        return draw.uniform(-90, 90), draw.uniform(-180, 180)

    sites = [(*place(), n) for n in range(300)] + [(10.0, 179.9, 400), (10.0, 179.9, 399), (90.0, 0.0, 401)]
    points = [*(place() for _ in range(200)), (10.0, -179.9), (10.0, -179.9), (89.9, 120.0), (-90.0, 5.0)]

    def km(a, b):
        (lat1, lon1), (lat2, lon2) = ([math.radians(v) for v in p[:2]] for p in (a, b))
        h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
        return 2 * EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(h)))

    got = nearest_site(
        spark.createDataFrame([(n, *p) for n, p in enumerate(points)], "id long, latitude double, longitude double"),
        spark.createDataFrame(sites, "latitude double, longitude double, site long"),
        ["site"],
    )
    for found in got.collect():
        distance, site = min((km(points[found["id"]], s), s[2]) for s in sites)
        assert found["site"] == site and math.isclose(found["distance_km"], distance, rel_tol=1e-6)
    assert got.count() == len(points)


def test_no_site_gives_null(spark):
    at = "latitude double, longitude double"
    points = spark.createDataFrame([(1.0, 2.0), (None, 2.0), (math.nan, 2.0)], at)
    got = nearest_site(points, spark.createDataFrame([], f"{at}, site long"), ["site"]).collect()
    assert [(r["distance_km"], r["site"]) for r in got] == [(None, None)] * 3


def test_share_below_counts_strictly_lower_rows(spark):
    values = spark.createDataFrame([("a", v) for v in (1.0, 1.5, 1.5, 3.0, None)] + [("b", 2.0)], "kind string, value double")
    marks = spark.createDataFrame(
        [("a", "tie", 1.5), ("a", "top", 9.0), ("a", "low", -2.0), ("a", "none", None), ("b", "x", 2.5), ("c", "y", 1.0)],
        "kind string, name string, value double",
    )
    got = {r["name"]: r["below_pct"] for r in share_below(values, marks, ["kind"]).collect()}
    assert got == {"tie": 25.0, "top": 100.0, "low": 0.0, "x": 100.0, "y": None}
