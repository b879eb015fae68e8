"""Physical-plan properties that the jobs rely on to scale."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bandscope.operators.claims import company_offers
from bandscope.plans import exclusions, income, institutions, market, reliability, speed, subsidy
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas", "PythonUDF")
ALL_PAIRS_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BUILDERS = {
    "availability_summary": market.availability_summary,
    "cost_comparison": market.cost_comparison,
    "cheapest_technology": market.cheapest_technology,
    "cost_premium": market.cost_premium,
    "funding": subsidy.funding,
    "award_comparison": subsidy.comparison,
    "reconciliation_inputs": subsidy.totals,
    "exclusions": exclusions.reason_groups,
    "institutions": institutions.institution_summary,
    "income": income.income,
    "tile_region_match": speed.tile_region_match,
    "trend": speed.trend,
    "reliability": lambda spark, base: reliability.samples(spark, base),
}


@pytest.mark.parametrize("name", sorted(BUILDERS))
def test_no_python_and_no_all_pairs_joins(spark, name):
    text = plan_text(BUILDERS[name](spark, data_dir("sf0.01")))
    assert not [n for n in PYTHON_NODES if n in text], text
    assert not [n for n in ALL_PAIRS_NODES if n in text], text


def test_offers_scan_reads_only_the_summary_columns(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        text = plan_text(market.availability_summary(spark, data_dir("sf0.01")))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    schema = text.split("ReadSchema: ", 1)[1].split("\n", 1)[0]
    for needed in ("brand_name", "technology", "max_advertised_download_speed", "state_usps", "source_file"):
        assert needed in schema
    for unused in ("frn", "location_id", "block_geoid", "h3_res8_id", "provider_id", "low_latency"):
        assert unused not in schema


def test_tile_scan_pushes_the_quarter_predicate(spark):
    text = plan_text(speed.tile_scan(spark, data_dir("sf0.01")))
    pushed = text.split("PushedFilters: ", 1)[1].split("\n", 1)[0]
    assert "EqualTo(year,2026)" in pushed and "quarter" in pushed
    assert "quadkey" not in text.split("ReadSchema: ", 1)[1].split("\n", 1)[0]


def test_spatial_join_broadcasts_the_edge_index(spark):
    text = plan_text(speed.tile_region_match(spark, data_dir("sf0.01")))
    assert "BroadcastHashJoin" in text and "BroadcastExchange" in text


def test_price_dimensions_are_broadcast(spark):
    text = plan_text(market.cost_comparison(spark, data_dir("sf0.01")))
    assert text.count("BroadcastHashJoin") >= 2


def test_allocation_aggregates_before_the_join(spark):
    text = plan_text(subsidy.funding_entries(spark, data_dir("sf0.01")))
    join_at = text.find("Join")
    partial_at = text.find("partial_count(1)")
    assert partial_at > join_at >= 0


def test_partitioned_tiles_are_pruned_by_quarter(spark, tmp_path):
    from bandscope.sources.tables import read_table

    base = tmp_path / "layout"
    tiles = read_table(spark, data_dir("sf0.01"), "tiles")
    tiles.write.partitionBy("type", "year", "quarter").parquet(str(base / "tiles.parquet"))
    scan = speed.tile_scan(spark, str(base))
    text = plan_text(scan)
    partition_filters = text.split("PartitionFilters: ", 1)[1].split("]", 1)[0]
    assert "year" in partition_filters and "quarter" in partition_filters
    expected = speed.tile_scan(spark, data_dir("sf0.01"))
    assert sorted(map(tuple, scan.collect())) == sorted(map(tuple, expected.collect()))


def test_filings_are_not_dealt_by_brand(spark):
    offers = spark.range(20_000).select(
        F.concat(F.lit("Brand "), F.col("id") % 1000).alias("brand_name"),
        F.lit("AR").alias("state_usps"),
        F.col("id").alias("location_id"),
        F.lit(100.0).alias("max_advertised_download_speed"),
        F.lit(20.0).alias("max_advertised_upload_speed"),
    )
    projects = spark.range(1000).select(F.concat(F.lit("Brand "), F.col("id"), F.lit(" LLC")).alias("subgrantee"))
    # Below the size of the filings, above that of the brands.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    try:
        filed = company_offers(offers, projects)
        text = plan_text(filed)
        assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text, text
        assert filed.where("served").count() == 20_000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
