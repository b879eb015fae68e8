"""Coverage jobs: service gaps, subsidies for places already served, largest providers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bandscope.operators import coverage as ops
from bandscope.operators.subsidy import first_figure_value
from bandscope.plans.market import offers_resolved
from bandscope.plans.subsidy import awards
from bandscope.sinks.tables import output_root, publish
from bandscope.sources.tables import read_table


def coverage_gap_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish each state's locations without 100/20 Mbps and the money per such location."""
    funded = read_table(spark, base_dir, "locations").join(read_table(spark, base_dir, "projects"), ["project_id"], "left_semi")
    gap = ops.coverage_gap(
        offers_resolved(spark, base_dir),
        funded,
        read_table(spark, base_dir, "unfunded"),
        first_figure_value(read_table(spark, base_dir, "state_figures"), "original_allocation"),
        awards(spark, base_dir),
    )
    return publish(gap, f"{output_root(spark, out_dir, base_dir)}/coverage_gap")


def funded_overlap_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the subsidised locations that have 100/20 Mbps already, and the dollars going to them."""
    overlap = ops.funded_overlap(
        read_table(spark, base_dir, "projects"), read_table(spark, base_dir, "locations"), offers_resolved(spark, base_dir)
    )
    return publish(overlap, f"{output_root(spark, out_dir, base_dir)}/funded_overlap")


def top_provider_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish each state's largest fiber, cable and DSL provider, compared with the researched table."""
    largest = ops.largest_providers(offers_resolved(spark, base_dir), read_table(spark, base_dir, "top_providers"))
    return publish(largest, f"{output_root(spark, out_dir, base_dir)}/top_provider")
