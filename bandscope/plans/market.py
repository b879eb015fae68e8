"""Market jobs: what broadband costs per Mbps, by technology, in each state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandscope.operators import market as ops
from bandscope.operators.claims import satellite_only_costs
from bandscope.operators.topn import spread_summary
from bandscope.sinks.tables import output_root, publish
from bandscope.sources.tables import read_table


def offers_resolved(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offers with resolved state and label (see :func:`ops.resolve_offers`)."""
    return ops.resolve_offers(read_table(spark, base_dir, "offers"))


def availability_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per (state, technology label) over every availability filing row."""
    return ops.technology_summary(offers_resolved(spark, base_dir))


def national_plans(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.cheapest_plan(read_table(spark, base_dir, "plans", with_order=True))


def state_provider_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.local_prices(read_table(spark, base_dir, "top_providers"), read_table(spark, base_dir, "provider_prices"))


def cost_comparison(spark: SparkSession, base_dir: str, summary: DataFrame | None = None) -> DataFrame:
    """Summary rows with their local or national plan and unit costs."""
    return ops.attach_prices(
        summary if summary is not None else availability_summary(spark, base_dir),
        national_plans(spark, base_dir),
        state_provider_prices(spark, base_dir),
    )


# ---------------------------------------------------------------- published jobs


def offer_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land the filings with resolved state and label, partitioned by state."""
    landed = offers_resolved(spark, base_dir)
    return publish(landed, f"{output_root(spark, out_dir, base_dir)}/offers_landed", partition_by=["state_usps"])


def availability_summary_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the availability summary, partitioned by state."""
    summary = availability_summary(spark, base_dir)
    return publish(summary, f"{output_root(spark, out_dir, base_dir)}/availability_summary", partition_by=["state_usps"])


def cost_comparison_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the cost comparison table."""
    return publish(cost_comparison(spark, base_dir), f"{output_root(spark, out_dir, base_dir)}/cost_comparison")


def satellite_only_cost_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish each state's locations with satellite service alone, and what they pay beyond wired prices."""
    costs = satellite_only_costs(offers_resolved(spark, base_dir), cost_comparison(spark, base_dir))
    return publish(costs, f"{output_root(spark, out_dir, base_dir)}/satellite_only_cost")


# ---------------------------------------------------------------- queries over the above


def cheapest_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lowest monthly price national plan per technology label."""
    return national_plans(spark, base_dir)


def local_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Researched plan price of each state's top wired provider."""
    return state_provider_prices(spark, base_dir)


def benchmark_price(spark: SparkSession, base_dir: str, slug: str = "leo_satellite", provider: str = "Lumora Orbital") -> DataFrame:
    """Cheapest monthly price of the benchmark LEO provider's plans."""
    return ops.benchmark_price(read_table(spark, base_dir, "plans"), slug, provider)


def cheapest_technology(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per state, the technology with the lowest cost per median Mbps."""
    return ops.cheapest_technology(cost_comparison(spark, base_dir))


def cost_premium(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licensed wireless over LEO, and LEO over the cheaper of fiber and cable, across states."""
    comparisons = {
        "licensed_vs_leo": (["Licensed Fixed Wireless"], [ops.LEO]),
        "leo_vs_wired": ([ops.LEO], ["Fiber", "Cable"]),
    }
    names = spark.createDataFrame([(n,) for n in comparisons], "comparison string")
    return ops.cost_premium(cost_comparison(spark, base_dir), comparisons, names)


def speed_standard_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per label, states whose median advertised speeds meet 100/20 Mbps."""
    return ops.speed_standard_check(availability_summary(spark, base_dir))


def cheaper_than_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Technologies cheaper per median Mbps than LEO satellite in the same state."""
    return ops.cheaper_than_benchmark(cost_comparison(spark, base_dir))


def metric_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per label: cheapest and dearest states by cost per median Mbps and their ratio."""
    return spread_summary(
        cost_comparison(spark, base_dir),
        "cost_per_fcc_median_mbps_usd",
        "state_usps",
        ["technology_label"],
        names=("states", "min_cost", "min_state", "max_cost", "max_state", "spread"),
    )


def compare_regions(spark: SparkSession, base_dir: str, a: str = "AR", b: str = "MA") -> DataFrame:
    """Two states' cost figures side by side per technology."""
    return ops.compare_regions(cost_comparison(spark, base_dir), a, b)


def ordered_cost_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each state's technologies ranked cheapest first per median Mbps, unpriced last."""
    return ops.rank_costs(cost_comparison(spark, base_dir)).withColumn("cost_rank", F.col("cost_rank").cast("int"))
