"""Price, ranking and comparison operators on tables small enough to work out by hand."""

from __future__ import annotations

from bandscope.operators import market, speed, subsidy
from bandscope.operators.topn import spread_summary

COSTS = "state_usps string, technology_label string, cost_per_fcc_median_mbps_usd double"


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_local_prices_need_provider_technology_and_price(spark):
    top = spark.createDataFrame(
        [("AR", "Fiber", "A"), ("AR", "Fiber", "A"), ("AR", "Cable", "A"), ("TX", "Cable", "B"), ("TX", "LEO Satellite", "C")],
        "state_usps string, technology string, provider string",
    )
    prices = spark.createDataFrame(
        [("A", "Fiber", "one", 50.0, None), ("B", "Cable", "two", None, 100.0), ("C", "LEO Satellite", "sky", 90.0, 100.0)],
        "provider string, technology string, plan string, monthly_price_usd double, advertised_mbps_down double",
    )
    assert rows(market.local_prices(top, prices), "state_usps") == [("AR", "Fiber", "A", "one", 50.0, None)]


def test_premium_uses_states_with_both_sides(spark):
    costs = spark.createDataFrame(
        [
            ("AR", "LEO Satellite", 1.0),
            ("AR", "Fiber", 0.5),
            ("AR", "Cable", 0.25),
            ("TX", "LEO Satellite", 1.0),
            ("TX", "Fiber", 2.0),
            ("UT", "LEO Satellite", 1.0),
            ("VT", "LEO Satellite", 1.0),
            ("VT", "Fiber", 0.0),
        ],
        COSTS,
    )
    names = spark.createDataFrame([("wired",), ("none",)], "comparison string")
    comparisons = {"wired": (["LEO Satellite"], ["Fiber", "Cable"]), "none": (["DSL (Copper)"], ["Fiber"])}
    assert rows(market.cost_premium(costs, comparisons, names), "comparison") == [
        ("none", 0, None, None, None, None, None, 0),
        ("wired", 2, 0.5, "TX", 2.25, 4.0, "AR", 1),
    ]


def test_cheaper_than_benchmark_is_strict_and_per_state(spark):
    costs = spark.createDataFrame(
        [
            ("AR", "LEO Satellite", 1.0),
            ("AR", "Fiber", 0.5),
            ("AR", "Cable", 1.0),
            ("AR", "DSL (Copper)", None),
            ("TX", "Fiber", 0.1),
        ],
        COSTS,
    )
    assert rows(market.cheaper_than_benchmark(costs), "state_usps") == [("AR", "Fiber", 0.5, 1.0)]


def test_affordability_is_a_share_of_monthly_income(spark):
    costs = spark.createDataFrame(
        [("AR", "Fiber", 50.0), ("AR", "Cable", None), ("TX", "Fiber", 50.0)],
        "state_usps string, technology_label string, monthly_price_usd double",
    )
    income = spark.createDataFrame([("AR", 60000.0, 2024)], "state_usps string, median_household_income_usd double, year int")
    assert rows(market.affordability(costs, income), "state_usps") == [("AR", "Fiber", 50.0, 60000.0, 2024, 1.0)]


def test_compared_regions_keep_technologies_of_either(spark):
    costs = spark.createDataFrame(
        [("AR", "Fiber", 5, 100.0, 0.5), ("MA", "Cable", 7, 200.0, None), ("TX", "Fiber", 9, 1.0, 1.0)],
        "state_usps string, technology_label string, locations_served long, median_max_down_mbps double, "
        "cost_per_fcc_median_mbps_usd double",
    )
    assert rows(market.compare_regions(costs, "AR", "MA"), "technology_label") == [
        ("Cable", None, 7, None, 200.0, None, None),
        ("Fiber", 5, None, 100.0, None, 0.5, None),
    ]


def test_spread_names_the_first_of_equal_extremes(spark):
    df = spark.createDataFrame([("TX", 1.0), ("AR", 1.0), ("UT", 4.0), ("VT", None)], "state_usps string, v double")
    assert rows(spread_summary(df, "v", "state_usps"), "states") == [(3, 1.0, "AR", 4.0, "UT", 4.0)]


def test_measured_speed_is_compared_in_states_with_both(spark):
    measured = spark.createDataFrame(
        [("AR", "fixed", 50.0), ("AR", "mobile", 9.0), ("UT", "fixed", 1.0)],
        "state_usps string, network_type string, median_down_mbps double",
    )
    advertised = spark.createDataFrame(
        [("AR", "Fiber", 200.0), ("AR", "Cable", 0.0), ("TX", "Fiber", 5.0)],
        "state_usps string, technology_label string, median_max_down_mbps double",
    )
    assert rows(speed.measured_vs_advertised(measured, advertised), "technology_label") == [
        ("AR", "Cable", 50.0, 0.0, None),
        ("AR", "Fiber", 50.0, 200.0, 0.25),
    ]


def test_region_totals_add_every_bucket(spark):
    projects = spark.createDataFrame(
        [("p", "AR", 100.0), ("q", "AR", 11.5), ("r", "TX", None)], "project_id string, state string, bead_support double"
    )
    locations = spark.createDataFrame([("p", 50), ("p", 50), ("p", 61)], "project_id string, technology int")
    entries = subsidy.allocate(projects, subsidy.location_counts(locations))
    totals = subsidy.region_totals(subsidy.funding_summary(entries))
    assert {r["state_usps"]: r["total_usd"] for r in totals.collect()} == {"AR": 111.5, "TX": 0.0}
