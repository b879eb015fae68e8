"""Subsidy operators on small hand-built inputs."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from bandscope.operators import subsidy as ops

PROJECTS = "project_id string, state string, bead_support double"
LOCATIONS = "project_id string, location_id long, technology int, state string"


def allocate(spark, projects, locations):
    p = spark.createDataFrame(projects, PROJECTS)
    loc = spark.createDataFrame(locations, LOCATIONS)
    return ops.allocate(p, ops.location_counts(loc))


def test_proportional_split_and_summary(spark):
    projects = [("AL-1", "AL", 100000.0), ("AL-2", "AL", 40000.0), ("TX-1", "TX", 9000.0)]
    locations = (
        [("AL-1", i, 50, "AL") for i in range(4)]
        + [("AL-2", 10, 50, "AL"), ("AL-2", 11, 50, "AL"), ("AL-2", 12, 61, "AL")]
        + [("TX-1", 20 + i, 61, "TX") for i in range(3)]
    )
    funding = {(r[0], r[1]): r for r in ops.funding_summary(allocate(spark, projects, locations)).collect()}
    fiber = funding[("AL", "Fiber")]
    assert (fiber["project_count"], fiber["locations_funded"], fiber["bead_support_usd"]) == (2, 6, 126666.67)
    assert funding[("AL", "LEO Satellite")]["bead_support_usd"] == 13333.33
    assert funding[("TX", "LEO Satellite")]["bead_support_usd"] == 9000.0
    assert funding[("TX", "LEO Satellite")]["usd_per_funded_location"] == 3000.0


def test_unknown_bucket_and_unknown_projects(spark):
    projects = [("P-1", "VT", 500.0), ("P-2", "VT", None), ("P-3", "VT", 100.0)]
    locations = [("P-3", 1, 10, "VT"), ("ZZ-9", 2, 10, "VT")]
    entries = allocate(spark, projects, locations)
    rows = {r["project_id"]: r for r in entries.collect()}
    assert set(rows) == {"P-1", "P-2", "P-3"}
    assert rows["P-1"]["technology"] is None and rows["P-1"]["locations"] == 0
    assert rows["P-1"]["location_share"] == 1.0 and rows["P-1"]["bead_support_share_usd"] == 500.0
    assert rows["P-2"]["bead_support_share_usd"] == 0.0
    funding = {r[1]: r for r in ops.funding_summary(entries).collect()}
    unknown = funding["Unknown (no location data)"]
    assert (unknown["project_count"], unknown["locations_funded"], unknown["bead_support_usd"]) == (2, 0, 500.0)
    assert unknown["usd_per_funded_location"] is None


def test_empty_locations_table(spark):
    entries = allocate(spark, [("P-1", "VT", 7.5)], [])
    assert [(r["technology_label"], r["bead_support_share_usd"]) for r in entries.collect()] == [("Unknown (no location data)", 7.5)]


@settings(max_examples=8, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 3), st.sampled_from([10, 50, 61, 99]), st.integers(1, 4)),
        min_size=1,
        max_size=25,
    ),
    st.lists(st.floats(0, 1e7, allow_nan=False), min_size=4, max_size=4),
)
def test_allocation_conserves_each_projects_money(spark, picks, amounts):
    projects = [(f"P-{i}", "ST", amounts[i]) for i in range(4)]
    locations = [(f"P-{p}", n * 100 + k, t, "ST") for n, (p, t, k) in enumerate(picks)]
    entries = allocate(spark, projects, locations).repartition(3)
    totals = {r[0]: (r[1], r[2]) for r in entries.groupBy("project_id").agg(F.sum("location_share"), F.sum("bead_support_share_usd")).collect()}
    for pid, _, usd in projects:
        share, dollars = totals[pid]
        assert share == pytest.approx(1.0)
        assert dollars == pytest.approx(usd, rel=1e-9, abs=1e-6)


def test_multi_project_locations_ignores_repeats(spark):
    loc = spark.createDataFrame(
        [("A", 1, 50, "X"), ("B", 1, 50, "X"), ("A", 2, 50, "X"), ("A", 2, 50, "X"), ("C", 3, 50, None)],
        LOCATIONS,
    )
    assert [tuple(r) for r in ops.multi_project_locations(loc).collect()] == [(1, 2)]


def test_reconcile_flags(spark):
    detail = spark.createDataFrame(
        [("AL", 140000.0), ("TX", 9000.0), ("NC", 11496.0), ("ZZ", 5.0), ("Z0", 0.0), ("NO", 1.0)],
        "state_usps string, total_usd double",
    )
    control = spark.createDataFrame(
        [("AL", 350000.0), ("TX", 9500.0), ("NC", 10000.0), ("ZZ", 0.0), ("Z0", 0.0), ("NO", None)],
        "state_usps string, provisional_award_usd double",
    )
    got = {r["state_usps"]: (r["pct_diff"], r["flagged"]) for r in ops.reconcile(detail, control).collect()}
    assert got == {
        "AL": (-60.0, True),
        "TX": (-5.3, False),
        "NC": (15.0, True),
        "ZZ": (None, True),
        "Z0": (None, False),
    }


def tiers(spark):
    verified = spark.createDataFrame(
        [("AA", 100.555, "01/02/2026")], "state_usps string, ntia_total_deployment_cost double, ntia_updated_date string"
    )
    totals = spark.createDataFrame([("AA", 5.0), ("BB", 6.0)], "state_usps string, total_usd double")
    legacy = spark.createDataFrame([("AA", 1.0), ("BB", 2.0), ("CC", None)], "state_usps string, amount double")
    return verified, totals, legacy


def test_award_tiers_in_priority_order(spark):
    verified, totals, legacy = tiers(spark)
    required = spark.createDataFrame([("AA",), ("BB",), ("CC",), (None,)], "state_usps string")
    got = {r[0]: tuple(r[1:]) for r in ops.resolve_awards(required, verified, totals, legacy).collect()}
    assert got == {
        "AA": (100.56, "ntia_pdf", "01/02/2026"),
        "BB": (6.0, "granular_fallback", None),
        "CC": (None, "legacy_unverified", None),
    }


def test_unresolved_award_fails_naming_the_state(spark):
    verified, totals, legacy = tiers(spark)
    required = spark.createDataFrame([("AA",), ("DD",)], "state_usps string")
    with pytest.raises(PySparkException, match="DD"):
        ops.resolve_awards(required, verified, totals, legacy).collect()


def test_verified_costs_first_usable_row_and_bad_amounts(spark):
    schema = "source_file string, line int, figure string, state string, state_usps string, series_id string, date string, value string"
    rows = [
        ("v/b.csv", 1, "verified_deployment_cost", "AA", None, None, "?", "300"),
        ("v/a.csv", 2, "verified_deployment_cost", None, "AA", None, "01/01/2026", "200"),
        ("v/a.csv", 1, "verified_deployment_cost", "AA", None, None, "?", "?"),
        ("v/a.csv", 3, "verified_deployment_cost", "BB", None, None, "02/02/2026", "10.5"),
    ]
    got = {r[0]: tuple(r[1:]) for r in ops.verified_costs(spark.createDataFrame(rows, schema)).collect()}
    assert got == {"AA": (200.0, "01/01/2026", "v/a.csv"), "BB": (10.5, "02/02/2026", "v/a.csv")}
    bad = spark.createDataFrame(rows + [("v/c.csv", 1, "verified_deployment_cost", "CC", None, None, "?", "12,5")], schema)
    with pytest.raises(PySparkException, match="12,5"):
        ops.verified_costs(bad).collect()
