"""Unfunded-location and institution operators."""

from __future__ import annotations

from bandscope.operators import exclusions, institutions

UNFUNDED = "location_id long, classification int, reason int, state string"
INSTITUTIONS = "cai_id long, type string, state string, latitude double, longitude double, name string"


def test_reason_summaries(spark):
    rows = [(1, 1, 5, "AL"), (2, 0, 5, "AL"), (3, None, 3, "AL"), (4, 1, 4, "TX"), (5, None, 5, "TX"), (None, 1, 99, "TX"), (7, 1, 5, None)]
    counts = exclusions.exclusion_counts(spark.createDataFrame(rows, UNFUNDED))
    by_state = {(r[0], r[1]): r for r in exclusions.exclusions_by_state(counts).collect()}
    assert by_state[("AL", 5)]["location_count"] == 2
    assert by_state[("AL", 5)]["underserved_share"] == 0.5
    assert by_state[("AL", 3)]["underserved_share"] is None
    assert by_state[("TX", 99)]["reason_label"] == "Unrecognized code"
    assert by_state[("TX", 99)]["location_count"] == 0
    assert all(k[0] is not None for k in by_state)
    overall = {r[0]: r for r in exclusions.exclusions_overall(counts).collect()}
    assert overall[5]["location_count"] == 4 and overall[5]["pct_of_total"] == 57.1
    groups = {r[0]: r for r in exclusions.reason_groups(counts).collect()}
    assert groups["already_served"]["location_count"] == 5
    assert groups["already_served"]["states"] == 2
    assert groups["unrecognized"]["pct_of_total"] == 0.0


def test_points_and_summary(spark):
    rows = [
        (1, "S", "AK", 61.2, -149.9, "a"),
        (2, "L", "HI", 21.3, -157.8, "b"),
        (3, "H", "AS", -14.3, -170.7, "c"),
        (4, "F", "GU", 13.4, 144.8, "d"),
        (5, "X", "TX", 0.0, -97.1, "e"),
        (6, "S", "TX", None, -97.0, "f"),
        (7, "S", "TX", 0.0, 0.0, "g"),
        (8, None, "TX", 30.0, -97.0, "h"),
        (9, "S", "TX", 30.123456, -97.000049, "i"),
    ]
    inst = spark.createDataFrame(rows, INSTITUTIONS)
    points = {r[0]: tuple(r[1:]) for r in institutions.map_points(inst).collect()}
    assert set(points) == {1, 2, 5, 9}
    assert points[9] == (30.1235, -97.0, "S", "TX")
    summary = {(r[0], r[1]): r[2] for r in institutions.point_summary(inst).collect()}
    assert summary[("total_usable", None)] == 6
    assert summary[("mapped", None)] == 4
    assert summary[("rejected", None)] == 3
    assert summary[("type_count", "School")] == 2
    assert summary[("type_count", "X")] == 1
    assert summary[("territory_excluded", "AS")] == 1 and summary[("territory_excluded", "GU")] == 1
    assert {k[1] for k in summary if k[0] == "state_covered"} == {"AK", "HI", "AS", "GU", "TX"}
    cells = {tuple(r[:3]): r[3] for r in institutions.point_density(inst).collect()}
    assert cells[(122, -300, "S")] == 1
    assert cells[(0, -195, "X")] == 1
