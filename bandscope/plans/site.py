"""Compact report rows for the published site, and the state map."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bandscope.functions.codes import TERRITORIES
from bandscope.functions.exprs import finite_or_null, round_half_even
from bandscope.operators import market as market_ops
from bandscope.plans.income import income
from bandscope.plans.market import availability_summary, cost_comparison
from bandscope.plans.speed import latest_speed, trend_pivot
from bandscope.plans.subsidy import comparison
from bandscope.sinks.exports import export_geojson, export_report_rows
from bandscope.sinks.tables import finish_run, new_run, output_root, publish
from bandscope.sources.boundaries import allowed_regions
from bandscope.sources.tables import read_table


def display(c: str, places: int) -> Column:
    """A figure for display: non-finite becomes null, then rounded half to even."""
    return round_half_even(finite_or_null(c), places)


def capitalised(c: str) -> Column:
    """First letter upper-cased, the rest as it is."""
    return F.concat(F.upper(F.substring(c, 1, 1)), F.expr(f"substring({c}, 2)"))


def site_cost_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cost comparison rows under short names, numbers to 3 places."""
    return cost_comparison(spark, base_dir).select(
        F.col("state_usps").alias("state"),
        F.col("technology_label").alias("tech"),
        "provider",
        display("monthly_price_usd", 3).alias("price"),
        display("median_max_down_mbps", 3).alias("mbps"),
        display("median_max_up_mbps", 3).alias("up"),
        display("cost_per_fcc_median_mbps_usd", 3).alias("cpm"),
        F.col("unique_providers").alias("providers"),
        F.col("locations_served").alias("locations"),
        F.col("price_basis").alias("basis"),
    )


def site_income_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest median household income per state under short names."""
    return income(spark, base_dir).select(
        F.col("state_usps").alias("state"),
        F.col("median_household_income_usd").alias("income"),
        "year",
    )


def site_speed_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest speed medians per state and network, speeds to 1 place, latency to 0."""
    return latest_speed(spark, base_dir).select(
        F.col("state_usps").alias("state"),
        capitalised("network_type").alias("net"),
        display("median_down_mbps", 1).alias("down"),
        display("median_up_mbps", 1).alias("up"),
        display("median_latency_ms", 0).alias("lat"),
        F.col("total_tests").alias("tests"),
    )


def site_trend_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarter-on-quarter trend rows, medians to 1 place."""
    return trend_pivot(spark, base_dir).select(
        F.col("state_usps").alias("state"),
        capitalised("network_type").alias("net"),
        display("q1_median_down_mbps", 1).alias("q1"),
        display("q2_median_down_mbps", 1).alias("q2"),
        display("q3_median_down_mbps", 1).alias("q3"),
        finite_or_null("pct_12").alias("pct12"),
        finite_or_null("pct_23").alias("pct"),
    )


MAP_PROPERTIES = [
    "state_usps",
    "name",
    "cheapest_technology",
    "cheapest_cost_per_mbps_usd",
    "leo_cost_per_mbps_usd",
    "leo_locations_served",
    "bead_allocation_usd",
    "bead_usd_per_gso_location",
    "has_data",
]


def state_map(
    spark: SparkSession,
    base_dir: str,
    costs: DataFrame | None = None,
    summary: DataFrame | None = None,
) -> DataFrame:
    """One row per state region with its shape, cheapest technology, LEO cost and award figures.

    Every joined side has at most one row per state, so each is broadcast.
    ``costs`` and ``summary`` reuse an already computed cost comparison and
    availability summary.
    """
    regions = allowed_regions(read_table(spark, base_dir, "boundaries"), allow=None, deny=TERRITORIES).select(
        F.col("stusps").alias("state_usps"), "name", "geometry"
    )
    if summary is None:
        # Used by several branches with different filters (which Catalyst
        # pushes below the aggregation, defeating exchange reuse), so the
        # small summary is materialized once and the offers scanned once.
        summary = availability_summary(spark, base_dir).checkpoint(eager=True)
    costs = costs if costs is not None else cost_comparison(spark, base_dir, summary)
    cheapest = market_ops.cheapest_technology(costs)
    leo = costs.where(F.col("technology_label") == market_ops.LEO).select(
        "state_usps",
        F.col("cost_per_fcc_median_mbps_usd").alias("leo_cost_per_mbps_usd"),
        F.col("locations_served").alias("leo_locations_served"),
    )
    awards = comparison(spark, base_dir, summary).select(
        "state_usps",
        F.col("provisional_award_usd").alias("bead_allocation_usd"),
        F.col("provisional_usd_per_gso_location").alias("bead_usd_per_gso_location"),
    )
    with_data = costs.select("state_usps").distinct().withColumn("has_data", F.lit(True))
    joined = (
        regions.join(F.broadcast(cheapest), ["state_usps"], "left")
        .join(F.broadcast(leo), ["state_usps"], "left")
        .join(F.broadcast(awards), ["state_usps"], "left")
        .join(F.broadcast(with_data), ["state_usps"], "left")
    )
    return joined.select(
        "state_usps",
        "name",
        "geometry",
        "cheapest_technology",
        "cheapest_cost_per_mbps_usd",
        "leo_cost_per_mbps_usd",
        "leo_locations_served",
        "bead_allocation_usd",
        "bead_usd_per_gso_location",
        F.coalesce("has_data", F.lit(False)).alias("has_data"),
    )


def state_map_path(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> str:
    """Where :func:`state_map_job` publishes the map."""
    return f"{output_root(spark, out_dir, base_dir)}/state_map"


def state_map_job(
    spark: SparkSession,
    base_dir: str,
    out_dir: str | None = None,
    *,
    costs: DataFrame | None = None,
    summary: DataFrame | None = None,
) -> DataFrame:
    """Publish the state map table and one GeoJSON feature per region, nulls kept."""
    root = output_root(spark, out_dir, base_dir)
    published = publish(state_map(spark, base_dir, costs, summary), state_map_path(spark, base_dir, out_dir))
    export_geojson(published, f"{root}/state_map_geojson", MAP_PROPERTIES)
    return published


def site_report_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> dict[str, str]:
    """Write the cost, speed, trend and income report rows as JSON lines, one folder each.

    Returns this run's folder of each row kind.
    """
    root = output_root(spark, out_dir, base_dir)
    kinds = {
        "cost": site_cost_rows,
        "speed": site_speed_rows,
        "trend": site_trend_rows,
        "income": site_income_rows,
    }
    folders = {}
    for kind, rows in kinds.items():
        folders[kind] = new_run(f"{root}/site_rows/{kind}")
        export_report_rows(rows(spark, base_dir), folders[kind])
        finish_run(spark, folders[kind])
    return folders


REPORT_COLUMNS = (
    "state string, tech string, net string, provider string, price double, mbps double, up double, cpm double, "
    "providers bigint, locations bigint, basis string, down double, lat double, tests bigint, q1 double, q2 double, "
    "q3 double, pct12 double, pct double, income double, year int"
)


def site_rows_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export all report rows and return them as read back from the files, ``kind`` naming their folder."""
    folders = site_report_export(spark, base_dir, out_dir)
    parts = [
        spark.read.schema(REPORT_COLUMNS).json(folder).select(F.lit(kind).alias("kind"), "*")
        for kind, folder in folders.items()
    ]
    return reduce(DataFrame.unionByName, parts)
