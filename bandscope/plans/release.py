"""The published site as one release: nine tables that readers get together or not at all.

A release is a folder of its own in which every job publishes its table.  The
blocking checks judge the tables in that folder.  Only a release without
violations is marked as published, in one step; until then, and whenever a job
or a check fails, readers keep the release before it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from bandscope.operators.subsidy import region_totals
from bandscope.plans.exclusions import exclusion_summary_job
from bandscope.plans.income import state_income_job
from bandscope.plans.institutions import institution_points_job
from bandscope.plans.market import availability_summary, cost_comparison
from bandscope.plans.quality import CheckInputs, check_map_consistency, check_satellite_rows, check_state_coverage
from bandscope.plans.site import state_map_job
from bandscope.plans.speed import regional_speed_job, speed_trend_job
from bandscope.plans.subsidy import comparison, funding_allocation_job
from bandscope.sinks.tables import finish_run, new_run, output_root, publish, published_run, read_published, scratch_path

#: Folder of each job's table within a release.
RELEASE_TABLES = {
    "cost_comparison_job": "cost_comparison",
    "regional_speed_job": "speed_summary",
    "speed_trend_job": "speed_trend",
    "state_income_job": "state_income",
    "funding_allocation_job": "funding_by_state_technology",
    "award_comparison_job": "award_comparison",
    "exclusion_summary_job": "exclusions_by_state",
    "institution_points_job": "institution_points",
    "state_map_job": "state_map",
}


class ReleaseInputs(CheckInputs):
    """The tables of one release, as the data checks read them."""

    def __init__(self, spark: SparkSession, base_dir: str, release: str, tables: dict[str, DataFrame]):
        super().__init__(spark, base_dir, release, materialize=False)
        self.tables = tables

    def summary(self) -> DataFrame:
        """The cost comparison keeps every row and figure of the availability summary."""
        return self.costs()

    def costs(self) -> DataFrame:
        return self.tables["cost_comparison_job"]

    def income(self) -> DataFrame:
        return self.tables["state_income_job"]

    def speed(self) -> DataFrame:
        return self.tables["regional_speed_job"]


Check = Callable[[SparkSession, str, ReleaseInputs], DataFrame]


def map_consistency(spark: SparkSession, base_dir: str, inputs: ReleaseInputs) -> DataFrame:
    """States whose cheapest technology on the release's map differs from its cost comparison."""
    return check_map_consistency(spark, base_dir, inputs.out_dir, inputs)


BLOCKING_CHECKS: tuple[Check, ...] = (check_state_coverage, check_satellite_rows, map_consistency)


def build_tables(spark: SparkSession, base_dir: str, release: str) -> dict[str, DataFrame]:
    """Write every table of a release under its folder; what several tables need is computed once."""
    summary = publish(availability_summary(spark, base_dir), scratch_path(spark, "availability-summary"))
    costs = publish(cost_comparison(spark, base_dir, summary), f"{release}/cost_comparison")

    def money() -> tuple[DataFrame, DataFrame]:
        split = funding_allocation_job(spark, base_dir, release)
        compared = comparison(spark, base_dir, summary, region_totals(split))
        return split, publish(compared, f"{release}/award_comparison")

    separate = {
        "regional_speed_job": regional_speed_job,
        "speed_trend_job": speed_trend_job,
        "state_income_job": state_income_job,
        "exclusion_summary_job": exclusion_summary_job,
        "institution_points_job": institution_points_job,
    }
    # Independent Spark jobs: small ones fill the cores that the last tasks of large ones leave.
    with ThreadPoolExecutor(max_workers=4) as pool:
        both = pool.submit(money)
        drawn = pool.submit(state_map_job, spark, base_dir, release, costs=costs, summary=summary)
        running = {name: pool.submit(job, spark, base_dir, release) for name, job in separate.items()}
        tables = {name: job.result() for name, job in running.items()}
        tables["funding_allocation_job"], tables["award_comparison_job"] = both.result()
        tables["state_map_job"] = drawn.result()
    return {"cost_comparison_job": costs, **tables}


def site_release_job(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, checks: Sequence[Check] = BLOCKING_CHECKS
) -> DataFrame:
    """Rebuild all tables as one release and publish it if no blocking check finds a violation.

    Returns a row per table with its number of rows, the violations over all
    ``checks``, and whether the release was published.
    """
    release = new_run(release_path(spark, base_dir, out_dir))
    tables = build_tables(spark, base_dir, release)
    inputs = ReleaseInputs(spark, base_dir, release, tables)
    violations = sum(check(spark, base_dir, inputs).count() for check in checks)
    rows = [(name, tables[name].count(), violations, violations == 0) for name in RELEASE_TABLES]
    if not violations:
        finish_run(spark, release)
    return spark.createDataFrame(rows, "table_name string, rows bigint, violations bigint, published boolean")


def release_path(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> str:
    return f"{output_root(spark, out_dir, base_dir)}/site_release"


def read_release(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> dict[str, DataFrame]:
    """All tables of the newest published release, by the name of their job."""
    release = published_run(spark, release_path(spark, base_dir, out_dir))
    if release is None:
        raise FileNotFoundError("no release has been published")
    return {job: read_published(spark, f"{release}/{folder}") for job, folder in RELEASE_TABLES.items()}
