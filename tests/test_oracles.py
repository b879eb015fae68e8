"""Every job against its reference SQL, on sf0.01 and on the odd tables.

The odd tables hold nulls, repeated rows and repeated keys; the reference SQL
is an independent statement of each job's result, run in DuckDB.
"""

from __future__ import annotations

import pytest

from bandscope.plans import (
    coverage,
    coverage_sql,
    exclusions,
    exclusions_sql,
    income,
    income_sql,
    institutions,
    institutions_sql,
    market,
    market_sql,
    quality,
    quality_sql,
    reliability,
    reliability_sql,
    release,
    release_sql,
    site,
    speed,
    speed_sql,
    subsidy,
    subsidy_sql,
)
from bandscope.streaming import refresh as refresh_streams
from bandscope.streaming import reliability as reliability_streams
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck

CASES = {
    "offer_ingest": (market.offer_ingest, market_sql.OFFERS_RESOLVED_SQL),
    "availability_summary_job": (market.availability_summary_job, market_sql.AVAILABILITY_SUMMARY_SQL),
    "cost_comparison_job": (market.cost_comparison_job, market_sql.COST_COMPARISON_SQL),
    "cheapest_plan": (market.cheapest_plan, market_sql.CHEAPEST_PLAN_SQL),
    "local_prices": (market.local_prices, market_sql.LOCAL_PRICES_SQL),
    "benchmark_price": (market.benchmark_price, market_sql.BENCHMARK_PRICE_SQL),
    "cheapest_technology": (market.cheapest_technology, market_sql.CHEAPEST_TECHNOLOGY_SQL),
    "cost_premium": (market.cost_premium, market_sql.COST_PREMIUM_SQL),
    "speed_standard_check": (market.speed_standard_check, market_sql.SPEED_STANDARD_CHECK_SQL),
    "cheaper_than_benchmark": (market.cheaper_than_benchmark, market_sql.CHEAPER_THAN_BENCHMARK_SQL),
    "metric_spread": (market.metric_spread, market_sql.METRIC_SPREAD_SQL),
    "compare_regions": (market.compare_regions, market_sql.COMPARE_REGIONS_SQL),
    "ordered_cost_report": (market.ordered_cost_report, market_sql.ORDERED_COST_REPORT_SQL),
    "site_cost_rows": (site.site_cost_rows, market_sql.SITE_COST_ROWS_SQL),
    "funding_allocation_job": (subsidy.funding_allocation_job, subsidy_sql.FUNDING_SQL),
    "project_technology_split": (subsidy.project_technology_split, subsidy_sql.PROJECT_TECHNOLOGY_SPLIT_SQL),
    "unattributed_projects": (subsidy.unattributed_projects, subsidy_sql.UNATTRIBUTED_PROJECTS_SQL),
    "multi_project_locations": (subsidy.multi_project_locations, subsidy_sql.MULTI_PROJECT_LOCATIONS_SQL),
    "region_totals": (subsidy.region_totals, subsidy_sql.REGION_TOTALS_SQL),
    "verified_costs": (subsidy.verified_costs, subsidy_sql.VERIFIED_COSTS_SQL),
    "provisional_awards_job": (subsidy.provisional_awards_job, subsidy_sql.PROVISIONAL_AWARDS_SQL),
    "award_comparison_job": (subsidy.award_comparison_job, subsidy_sql.AWARD_COMPARISON_SQL),
    "funding_reconciliation_job": (subsidy.funding_reconciliation_job, subsidy_sql.FUNDING_RECONCILIATION_SQL),
    "funding_by_technology": (subsidy.funding_by_technology, subsidy_sql.FUNDING_BY_TECHNOLOGY_SQL),
    "award_per_location_spread": (subsidy.award_per_location_spread, subsidy_sql.AWARD_PER_LOCATION_SPREAD_SQL),
    "award_source_profile": (subsidy.award_source_profile, subsidy_sql.AWARD_SOURCE_PROFILE_SQL),
    "reconciliation_profile": (subsidy.reconciliation_profile, subsidy_sql.RECONCILIATION_PROFILE_SQL),
    "coverage_gap_job": (coverage.coverage_gap_job, coverage_sql.COVERAGE_GAP_SQL),
    "funded_overlap_job": (coverage.funded_overlap_job, coverage_sql.FUNDED_OVERLAP_SQL),
    "top_provider_job": (coverage.top_provider_job, coverage_sql.TOP_PROVIDER_SQL),
    "institution_speed_job": (institutions.institution_speed_job, institutions_sql.INSTITUTION_SPEED_SQL),
    "market_overlay_job": (reliability.market_overlay_job, reliability_sql.MARKET_OVERLAY_SQL),
    "income_year_profile": (income.income_year_profile, income_sql.INCOME_YEAR_PROFILE_SQL),
    "exclusion_summary_job": (exclusions.exclusion_summary_job, exclusions_sql.EXCLUSIONS_BY_STATE_SQL),
    "exclusions_overall": (exclusions.exclusions_overall, exclusions_sql.EXCLUSIONS_OVERALL_SQL),
    "reason_groups": (exclusions.reason_groups, exclusions_sql.REASON_GROUPS_SQL),
    "institution_points_job": (institutions.institution_points_job, institutions_sql.INSTITUTION_POINTS_SQL),
    "institution_summary": (institutions.institution_summary, institutions_sql.INSTITUTION_SUMMARY_SQL),
    "point_density": (institutions.point_density, institutions_sql.POINT_DENSITY_SQL),
    "state_income_job": (income.state_income_job, income_sql.STATE_INCOME_SQL),
    "affordability_job": (income.affordability_job, income_sql.AFFORDABILITY_SQL),
    "site_income_rows": (site.site_income_rows, income_sql.SITE_INCOME_ROWS_SQL),
    "boundary_scan": (speed.boundary_scan, speed_sql.BOUNDARY_SCAN_SQL),
    "tile_scan": (speed.tile_scan, speed_sql.TILE_SCAN_SQL),
    "latest_tile_quarter": (speed.latest_tile_quarter, speed_sql.LATEST_TILE_QUARTER_SQL),
    "tile_region_match": (speed.tile_region_match, speed_sql.TILE_REGION_MATCH_SQL),
    "regional_speed_job": (speed.regional_speed_job, speed_sql.REGIONAL_SPEED_SQL),
    "speed_trend_job": (speed.speed_trend_job, speed_sql.SPEED_TREND_SQL),
    "trend_pivot": (speed.trend_pivot, speed_sql.TREND_PIVOT_SQL),
    "measured_vs_advertised": (speed.measured_vs_advertised, speed_sql.MEASURED_VS_ADVERTISED_SQL),
    "site_speed_rows": (site.site_speed_rows, speed_sql.SITE_SPEED_ROWS_SQL),
    "site_trend_rows": (site.site_trend_rows, speed_sql.SITE_TREND_ROWS_SQL),
    "state_map_job": (site.state_map_job, quality_sql.STATE_MAP_SQL),
    "probe_parse": (reliability.probe_parse, reliability_sql.PROBE_PARSE_SQL),
    "transfer_throughput": (reliability.transfer_throughput, reliability_sql.TRANSFER_THROUGHPUT_SQL),
    "reliability_report_job": (reliability.reliability_report_job, reliability_sql.RELIABILITY_SUMMARY_SQL),
    "sample_ingest_stream": (reliability_streams.sample_ingest_stream, reliability_sql.SAMPLES_SQL),
    "reliability_stream": (reliability_streams.reliability_stream, reliability_sql.RELIABILITY_SUMMARY_SQL),
    "offers_state_refresh_stream": (refresh_streams.offers_state_refresh_stream, market_sql.AVAILABILITY_SUMMARY_SQL),
    "tiles_quarter_refresh_stream": (refresh_streams.tiles_quarter_refresh_stream, speed_sql.SPEED_TREND_SQL),
    "satellite_only_cost_job": (market.satellite_only_cost_job, market_sql.SATELLITE_ONLY_COST_SQL),
    "exclusion_claims_job": (exclusions.exclusion_claims_job, coverage_sql.EXCLUSION_CLAIMS_SQL),
    "award_winner_job": (subsidy.award_winner_job, coverage_sql.AWARD_WINNER_SQL),
    "reconciliation_causes_job": (subsidy.reconciliation_causes_job, subsidy_sql.RECONCILIATION_CAUSES_SQL),
    "slow_area_job": (speed.slow_area_job, speed_sql.SLOW_AREA_SQL),
    "site_release_job": (release.site_release_job, release_sql.SITE_RELEASE_SQL),
    "incident_log_job": (reliability.incident_log_job, reliability_sql.INCIDENT_LOG_SQL),
    "check_required_columns": (quality.check_required_columns, quality_sql.CHECK_REQUIRED_COLUMNS_SQL),
    "check_domain_values": (quality.check_domain_values, quality_sql.CHECK_DOMAIN_VALUES_SQL),
    "check_state_coverage": (quality.check_state_coverage, quality_sql.CHECK_STATE_COVERAGE_SQL),
    "check_unique_keys": (quality.check_unique_keys, quality_sql.CHECK_UNIQUE_KEYS_SQL),
    "check_satellite_rows": (quality.check_satellite_rows, quality_sql.CHECK_SATELLITE_ROWS_SQL),
    "check_value_ranges": (quality.check_value_ranges, quality_sql.CHECK_VALUE_RANGES_SQL),
    "check_constant_benchmark": (quality.check_constant_benchmark, quality_sql.CHECK_CONSTANT_BENCHMARK_SQL),
    "check_price_references": (quality.check_price_references, quality_sql.CHECK_PRICE_REFERENCES_SQL),
    "check_map_consistency": (quality.check_map_consistency, quality_sql.CHECK_MAP_CONSISTENCY_SQL),
    "data_quality_report": (quality.data_quality_report, quality_sql.DATA_QUALITY_REPORT_SQL),
}

WRITES = {
    "satellite_only_cost_job", "exclusion_claims_job", "award_winner_job", "reconciliation_causes_job", "slow_area_job",
    "incident_log_job", "site_release_job",
    "coverage_gap_job", "funded_overlap_job", "top_provider_job", "institution_speed_job", "market_overlay_job",
    "offer_ingest", "availability_summary_job", "cost_comparison_job", "funding_allocation_job",
    "provisional_awards_job", "award_comparison_job", "funding_reconciliation_job", "exclusion_summary_job",
    "institution_points_job", "state_income_job", "affordability_job", "regional_speed_job", "speed_trend_job",
    "state_map_job", "reliability_report_job", "sample_ingest_stream", "reliability_stream",
    "offers_state_refresh_stream", "tiles_quarter_refresh_stream", "check_map_consistency", "data_quality_report",
}


@pytest.mark.parametrize("dataset", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, out_dir, name, dataset):
    base = data_dir(dataset)
    job, sql = CASES[name]
    result = job(spark, base, out_dir=out_dir) if name in WRITES else job(spark, base)
    expected = duck(base).sql(sql).df()
    assert_same_rows(result, expected)
