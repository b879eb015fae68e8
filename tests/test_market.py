"""Market operators on small hand-built inputs."""

from __future__ import annotations

from pyspark.sql import functions as F

from bandscope.operators import market as ops
from bandscope.sources.tables import INPUT_SCHEMAS

OFFER_COLUMNS = [f.name for f in INPUT_SCHEMAS["offers"].fields]


def offers(spark, rows):
    """Offers rows from (state, technology, brand, down, up, source_file) tuples."""
    full = []
    for i, (state, tech, brand, down, up, source) in enumerate(rows):
        full.append(("0000000001", 100 + i, brand, 1000 + i, tech, down, up, 0, "R", state, "0" * 15, "h3", source))
    return spark.createDataFrame(full, INPUT_SCHEMAS["offers"])


def summary_of(spark, rows):
    return {(r["state_usps"], r["technology_label"]): r for r in ops.technology_summary(ops.resolve_offers(offers(spark, rows))).collect()}


def test_counts_labels_and_other(spark):
    got = summary_of(
        spark,
        [
            ("AL", 61, "Orbit", 100.0, 10.0, "al_fixed/a.csv"),
            ("AL", 61, "Orbit", 200.0, 20.0, "al_fixed/a.csv"),
            ("AL", 60, "Geo", 25.0, 3.0, "al_fixed/b.csv"),
            ("AL", 99, "Mystery", 5.0, 1.0, "al_fixed/c.csv"),
        ],
    )
    assert got[("AL", "LEO Satellite")]["locations_served"] == 2
    assert got[("AL", "LEO Satellite")]["unique_providers"] == 1
    assert got[("AL", "GSO Satellite")]["locations_served"] == 1
    assert got[("AL", "Other")]["locations_served"] == 1


def test_exact_interpolated_median_skips_nan_and_null(spark):
    rows = [("TX", 50, "F", d, 1.0, "tx_fixed/f.csv") for d in (1.0, 2.0, 3.0, 10.0)]
    rows += [("TX", 50, "F", float("nan"), None, "tx_fixed/f.csv"), ("TX", 50, "F", None, 5.0, "tx_fixed/f.csv")]
    got = summary_of(spark, rows)[("TX", "Fiber")]
    assert got["median_max_down_mbps"] == 2.5
    assert got["median_max_up_mbps"] == 1.0
    assert got["locations_served"] == 6
    odd = summary_of(spark, [("TX", 50, "F", d, 1.0, "tx_fixed/f.csv") for d in (100.0, 200.0, 300.0)])
    assert odd[("TX", "Fiber")]["median_max_down_mbps"] == 200.0


def test_all_null_speeds_give_null_median(spark):
    got = summary_of(spark, [("VT", 10, "D", None, None, "vt_fixed/d.csv")])
    assert got[("VT", "DSL (Copper)")]["median_max_down_mbps"] is None


def test_missing_state_comes_from_folder_and_brands_compare_exactly(spark):
    got = summary_of(
        spark,
        [
            (None, 40, "Cable Co", 100.0, 10.0, "nj_fixed/bdc_NJ_Cable.csv"),
            ("NJ", 40, "cable co", 100.0, 10.0, "nj_fixed/bdc_NJ_Cable.csv"),
            ("NJ", 40, "Cable Co ", 100.0, 10.0, "nj_fixed/bdc_NJ_Cable.csv"),
            ("NJ", 40, None, 100.0, 10.0, "nj_fixed/bdc_NJ_Cable.csv"),
        ],
    )
    assert set(got) == {("NJ", "Cable")}
    assert got[("NJ", "Cable")]["locations_served"] == 4
    assert got[("NJ", "Cable")]["unique_providers"] == 3


def plans(spark, rows):
    schema = "technology string, provider string, plan string, monthly_price_usd double, advertised_mbps_down double, _file string, _row long"
    return spark.createDataFrame([(*r, "f", i) for i, r in enumerate(rows)], schema)


def test_cheapest_plan_ties_go_to_stored_order(spark):
    rows = [
        ("fiber", "B", "b", 50.0, 300.0),
        ("fiber", "A", "a", 40.0, 100.0),
        ("fiber", "C", "c", 40.0, 1000.0),
        ("fiber", "D", "d", 10.0, None),
        ("direct_to_cell", "X", "x", 5.0, 5.0),
        ("cable", "E", "e", None, 100.0),
        ("dsl", "G", "g", 60.0, 10.0),
    ]
    df = plans(spark, rows).repartition(4)
    got = {r["technology_label"]: r for r in ops.cheapest_plan(df).collect()}
    assert set(got) == {"Fiber", "DSL (Copper)"}
    assert got["Fiber"]["provider"] == "A"
    assert got["DSL (Copper)"]["plan"] == "g"


def test_local_plan_replaces_the_whole_record(spark):
    summary = spark.createDataFrame(
        [
            ("AK", "Fiber", 10, 2, 1000.0, 1000.0),
            ("AK", "Cable", 5, 1, 0.0, 10.0),
            ("AK", "LBR Fixed Wireless", 3, 1, 50.0, 5.0),
            ("AL", "Fiber", 7, 1, 500.0, 500.0),
        ],
        "state_usps string, technology_label string, locations_served long, unique_providers long, median_max_down_mbps double, median_max_up_mbps double",
    )
    national = spark.createDataFrame(
        [("Fiber", "Nat", "n", 50.0, 500.0), ("Cable", "NatC", "c", 40.0, 100.0)],
        "technology_label string, provider string, plan string, monthly_price_usd double, advertised_mbps_down double",
    )
    local = spark.createDataFrame(
        [("AK", "Fiber", "Loc", "l", 45.0, None)],
        "state_usps string, technology_label string, provider string, plan string, monthly_price_usd double, advertised_mbps_down double",
    )
    got = {(r["state_usps"], r["technology_label"]): r for r in ops.attach_prices(summary, national, local).collect()}
    ak = got[("AK", "Fiber")]
    assert (ak["provider"], ak["advertised_mbps_down"], ak["price_basis"]) == ("Loc", None, "state_provider")
    assert ak["cost_per_advertised_mbps_usd"] is None
    assert ak["cost_per_fcc_median_mbps_usd"] == 0.045
    cable = got[("AK", "Cable")]
    assert cable["monthly_price_usd"] == 40.0 and cable["cost_per_fcc_median_mbps_usd"] is None
    assert cable["cost_per_advertised_mbps_usd"] == 0.4
    lbr = got[("AK", "LBR Fixed Wireless")]
    assert lbr["price_basis"] is None and lbr["provider"] is None
    assert got[("AL", "Fiber")]["price_basis"] == "national"


def test_cheapest_technology_ties(spark):
    costs = spark.createDataFrame(
        [
            ("AK", "Fiber", 10, 0.05),
            ("AK", "Cable", 20, 0.05),
            ("AK", "DSL (Copper)", 30, None),
            ("AL", "Cable", 5, 0.1),
            ("AL", "Fiber", 5, 0.1),
            ("AR", "Fiber", 5, None),
        ],
        "state_usps string, technology_label string, locations_served long, cost_per_fcc_median_mbps_usd double",
    )
    got = {r[0]: r[1] for r in ops.cheapest_technology(costs.repartition(3)).collect()}
    assert got == {"AK": "Cable", "AL": "Cable"}


def test_rank_costs_puts_unpriced_last(spark):
    costs = spark.createDataFrame(
        [("AK", "Fiber", 0.2), ("AK", "Cable", None), ("AK", "DSL (Copper)", 0.1), ("AK", "Other", 0.1)],
        "state_usps string, technology_label string, cost_per_fcc_median_mbps_usd double",
    )
    got = {r["technology_label"]: r["cost_rank"] for r in ops.rank_costs(costs).collect()}
    assert got == {"DSL (Copper)": 1, "Other": 2, "Fiber": 3, "Cable": 4}


def test_speed_standard_null_median_fails(spark):
    summary = spark.createDataFrame(
        [("AK", "Fiber", 1000.0, 1000.0), ("AL", "Fiber", 100.0, 20.0), ("AR", "Fiber", None, 50.0), ("AZ", "Fiber", 100.0, 19.9)],
        "state_usps string, technology_label string, median_max_down_mbps double, median_max_up_mbps double",
    )
    row = ops.speed_standard_check(summary).first()
    assert (row["states_meeting"], row["states_total"]) == (2, 4)


def test_benchmark_price_allows_missing_speed(spark):
    df = spark.createDataFrame(
        [("leo_satellite", "Lumora Orbital", 120.0, None), ("leo_satellite", "Lumora Orbital", None, 100.0), ("leo_satellite", "Other", 10.0, 1.0)],
        "technology string, provider string, monthly_price_usd double, advertised_mbps_down double",
    )
    assert ops.benchmark_price(df).first()[0] == 120.0
    assert ops.benchmark_price(df.where(F.lit(False))).first()[0] is None
