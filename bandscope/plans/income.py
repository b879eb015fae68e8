"""Household income and affordability jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandscope.operators import income as ops
from bandscope.operators import market as market_ops
from bandscope.operators.topn import result_profile
from bandscope.plans.market import cost_comparison
from bandscope.sinks.tables import output_root, publish
from bandscope.sources.tables import read_table


def income(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.latest_income(read_table(spark, base_dir, "state_figures"))


def state_income_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish each state's latest real median household income."""
    return publish(income(spark, base_dir), f"{output_root(spark, out_dir, base_dir)}/state_income")


def affordability_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish plan prices as a share of monthly median household income."""
    afford = market_ops.affordability(cost_comparison(spark, base_dir), income(spark, base_dir))
    return publish(afford, f"{output_root(spark, out_dir, base_dir)}/affordability")


def income_year_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """States per latest income year, plus a total, with the median income of each group."""
    profile = result_profile(income(spark, base_dir), "year", value="median_household_income_usd")
    return profile.select("year", "is_total", "states", F.col("median_value").alias("median_income_usd"))
