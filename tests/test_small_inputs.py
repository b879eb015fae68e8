"""Award figures, profiles, the state map and input checks on tables small enough to work out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql.types import StructType

from bandscope.functions.codes import UNKNOWN_PROJECT_LABEL
from bandscope.operators import subsidy
from bandscope.operators.topn import result_profile
from bandscope.plans.quality import check_price_references, check_required_columns
from bandscope.plans.site import state_map
from bandscope.sources.tables import INPUT_SCHEMAS, table_path
from bandscope.sources.tiles import scan_tiles


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


@pytest.fixture()
def stored(spark, tmp_path):
    """Write input tables, given as lists of dicts, and return their folder."""

    def store(**tables):
        for name, content in tables.items():
            schema = StructType(INPUT_SCHEMAS[name].fields)
            full = [tuple(row.get(field.name) for field in schema) for row in content]
            spark.createDataFrame(full, schema).coalesce(1).write.parquet(table_path(str(tmp_path), name))
        return str(tmp_path)

    return store


def test_awards_against_allocations(spark):
    allocations = spark.createDataFrame([("AR", "200"), ("TX", "0"), (None, "9")], "state_usps string, value string")
    awards = spark.createDataFrame(
        [("AR", 150.0, "ntia_pdf"), ("TX", 10.0, "legacy_unverified")],
        "state_usps string, provisional_award_usd double, source string",
    )
    gso = spark.createDataFrame([("AR", 4)], "state_usps string, locations_served long")
    benchmark = spark.createDataFrame([(10.0,)], "benchmark_monthly_usd double")
    assert rows(subsidy.award_comparison(allocations, awards, gso, benchmark), "state_usps") == [
        ("AR", 200.0, 150.0, "ntia_pdf", -25.0, 4, 37.5, 3.8),
        ("TX", 0.0, 10.0, "legacy_unverified", None, None, None, None),
    ]


def test_national_funding_by_technology(spark):
    funding = spark.createDataFrame(
        [("AR", "Fiber", 3, 90.0), ("TX", "Fiber", 1, 30.0), ("AR", "LEO Satellite", 4, 40.0), ("AR", UNKNOWN_PROJECT_LABEL, 0, 5.0)],
        "state_usps string, technology_label string, locations_funded long, bead_support_usd double",
    )
    assert rows(subsidy.funding_by_technology(funding), "technology_label") == [
        ("Fiber", 4, 120.0, 50.0, 30.0, 3.0),
        ("LEO Satellite", 4, 40.0, 50.0, 10.0, 1.0),
        (UNKNOWN_PROJECT_LABEL, 0, 5.0, 0.0, None, None),
    ]


def test_profile_has_a_row_per_category_and_a_total(spark):
    df = spark.createDataFrame(
        [("a", "AR", 1.0, True), ("a", "AR", 3.0, False), ("b", "TX", None, True), (None, None, 10.0, None)],
        "kind string, state_usps string, gap double, late boolean",
    )
    assert rows(result_profile(df, "kind", value="gap", flag="late"), "is_total", "kind") == [
        (None, False, 1, 0, 0, 10.0),
        ("a", False, 2, 1, 1, 2.0),
        ("b", False, 1, 1, 1, None),
        (None, True, 4, 2, 2, 3.0),
    ]


def test_state_map_keeps_states_without_data(spark, stored):
    square = [[[{"x": 0.0, "y": 0.0}, {"x": 1.0, "y": 0.0}, {"x": 1.0, "y": 1.0}, {"x": 0.0, "y": 0.0}]]]
    shapes = [{"stusps": s, "name": s.lower(), "geometry_type": "MultiPolygon", "geometry": square} for s in ("AR", "MA", "PR")]
    figure = {"source_file": "f", "line": 1, "date": "d"}
    base = stored(
        boundaries=shapes,
        state_figures=[
            figure | {"figure": "original_allocation", "state_usps": "AR", "value": "2000"},
            figure | {"figure": "original_allocation", "state_usps": "MA", "value": "50"},
            figure | {"figure": "verified_deployment_cost", "state": "AR", "value": "1000"},
            figure | {"figure": "legacy_award", "state_usps": "MA", "value": "77"},
        ],
        projects=[],
        locations=[],
        plans=[],
    )
    costs = spark.createDataFrame(
        [("AR", "Fiber", 0.1, 9), ("AR", "LEO Satellite", 0.5, 3), ("AR", "GSO Satellite", None, 4)],
        "state_usps string, technology_label string, cost_per_fcc_median_mbps_usd double, locations_served long",
    )
    drawn = state_map(spark, base, costs=costs, summary=costs).drop("geometry")
    assert rows(drawn, "state_usps") == [
        ("AR", "ar", "Fiber", 0.1, 0.5, 3, 1000.0, 250.0, True),
        ("MA", "ma", None, None, None, None, 77.0, None, False),
    ]


def test_missing_columns_and_tables_are_reported(spark, tmp_path):
    base = str(tmp_path)
    spark.createDataFrame([("a", 1.0)], "provider string, monthly_price_usd double").write.parquet(table_path(base, "plans"))
    report = check_required_columns(spark, base)
    assert report.count() == sum(len(schema.fields) for schema in INPUT_SCHEMAS.values())
    assert rows(report.where("present").drop("present"), "column_name") == [("plans", "monthly_price_usd"), ("plans", "provider")]


def test_providers_without_a_price_record_or_a_reason(spark, stored):
    base = stored(
        top_providers=[
            {"state_usps": "AR", "technology": "Fiber", "provider": "A"},
            {"state_usps": "TX", "technology": "Fiber", "provider": "A"},
            {"state_usps": "AR", "technology": "Cable", "provider": "B"},
        ],
        provider_prices=[
            {"provider": "A", "technology": "Cable", "monthly_price_usd": 5.0},
            {"provider": "B", "technology": "Cable", "notes": "by request"},
            {"provider": "C", "technology": "DSL"},
        ],
    )
    assert rows(check_price_references(spark, base), "check_name") == [
        ("blank_price_no_note", "C", "DSL"),
        ("no_price_row", "A", "Fiber"),
    ]


def test_a_missing_quarter_is_named(spark, stored):
    base = stored(tiles=[{"quadkey": "0", "type": "fixed", "year": 2026, "quarter": 1}])
    assert scan_tiles(spark, base, [("fixed", 2026, 1)], ["quadkey"]).count() == 1
    with pytest.raises(ValueError, match="mobile in 2026Q1"):
        scan_tiles(spark, base, [("fixed", 2026, 1), ("mobile", 2026, 1)])
