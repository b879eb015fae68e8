"""Subsidy jobs: allocate project dollars, resolve provisional awards, reconcile."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from bandscope.operators import market as market_ops
from bandscope.operators import subsidy as ops
from bandscope.operators.claims import award_winners, company_offers
from bandscope.operators.topn import result_profile, spread_summary
from bandscope.plans.market import availability_summary, offers_resolved
from bandscope.sinks.tables import output_root, publish, scratch_path
from bandscope.sources.csv_files import read_csv_tree
from bandscope.sources.tables import read_table

log = logging.getLogger(__name__)


def funding_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (project, technology) shares of locations and dollars."""
    counts = ops.location_counts(read_table(spark, base_dir, "locations"))
    return ops.allocate(read_table(spark, base_dir, "projects"), counts)


def funding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Funding per (state, technology label)."""
    return ops.funding_summary(funding_entries(spark, base_dir))


def totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.region_totals(funding(spark, base_dir))


def verified(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.verified_costs(read_table(spark, base_dir, "state_figures"))


def awards(spark: SparkSession, base_dir: str, region_totals: DataFrame | None = None) -> DataFrame:
    """Provisional award per allocated state, with the tier that decided it.

    ``region_totals`` reuses already computed funding totals.
    """
    figures = read_table(spark, base_dir, "state_figures")
    required = ops.figure_rows(figures, "original_allocation")
    return ops.resolve_awards(
        required,
        ops.verified_costs(figures),
        region_totals if region_totals is not None else totals(spark, base_dir),
        ops.first_figure_value(figures, "legacy_award"),
    )


def comparison(
    spark: SparkSession,
    base_dir: str,
    summary: DataFrame | None = None,
    region_totals: DataFrame | None = None,
) -> DataFrame:
    """Award comparison per allocated state (``summary`` and ``region_totals`` reuse computed tables)."""
    figures = read_table(spark, base_dir, "state_figures")
    summary = summary if summary is not None else availability_summary(spark, base_dir)
    gso = summary.where(F.col("technology_label") == market_ops.GSO)
    bench = market_ops.benchmark_price(read_table(spark, base_dir, "plans"))
    return ops.award_comparison(
        ops.figure_rows(figures, "original_allocation"), awards(spark, base_dir, region_totals), gso, bench
    )


# ---------------------------------------------------------------- published jobs


def funding_allocation_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish funding per (state, technology); warn about locations under several projects."""
    offenders = ops.multi_project_locations(read_table(spark, base_dir, "locations")).count()
    if offenders:
        log.warning("%d location ids are filed under more than one project; their dollars and locations count twice", offenders)
    return publish(funding(spark, base_dir), f"{output_root(spark, out_dir, base_dir)}/funding_by_state_technology")


def provisional_awards_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the provisional awards with the source that decided each."""
    return publish(awards(spark, base_dir), f"{output_root(spark, out_dir, base_dir)}/provisional_awards")


def award_comparison_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the award comparison."""
    return publish(comparison(spark, base_dir), f"{output_root(spark, out_dir, base_dir)}/award_comparison")


def funding_reconciliation_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish project-built totals against published awards, with large gaps flagged."""
    # The totals feed both sides; they are one row per state, checkpointed
    # so the locations are scanned once.
    detail = totals(spark, base_dir).checkpoint(eager=True)
    rec = ops.reconcile(detail, comparison(spark, base_dir, region_totals=detail))
    return publish(rec, f"{output_root(spark, out_dir, base_dir)}/funding_reconciliation")


def reconciliation_causes_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish what may explain each flagged gap between project totals and the published award."""
    projects, locations = read_table(spark, base_dir, "projects"), read_table(spark, base_dir, "locations")
    # A few rows per state that three parts below read.
    split = publish(funding(spark, base_dir), scratch_path(spark, "funding"))
    detail = ops.region_totals(split)
    shared = locations.join(ops.multi_project_locations(locations), ["location_id"], "left_semi").select("project_id", "location_id")
    causes = ops.reconciliation_causes(
        ops.reconcile(detail, comparison(spark, base_dir, region_totals=detail)).where("flagged"),
        awards(spark, base_dir, detail),
        ops.first_figure_value(read_table(spark, base_dir, "state_figures"), "legacy_award"),
        split,
        ops.unattributed_projects(projects, locations),
        shared.join(projects, ["project_id"]).select(F.col("state").alias("state_usps"), "location_id"),
    )
    return publish(causes, f"{output_root(spark, out_dir, base_dir)}/reconciliation_causes")


def award_winner_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish which companies win subsidies in each state, and what they serve there already."""
    projects = read_table(spark, base_dir, "projects")
    filed = publish(company_offers(offers_resolved(spark, base_dir), projects), scratch_path(spark, "company-offers"))
    winners = award_winners(projects, read_table(spark, base_dir, "locations"), filed)
    return publish(winners, f"{output_root(spark, out_dir, base_dir)}/award_winners")


# ---------------------------------------------------------------- queries


def project_technology_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per project and technology: share of locations and allocated dollars."""
    return funding_entries(spark, base_dir)


def unattributed_projects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Projects that filed no locations, with their full amounts."""
    return ops.unattributed_projects(read_table(spark, base_dir, "projects"), read_table(spark, base_dir, "locations"))


def multi_project_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Location ids filed under more than one project."""
    return ops.multi_project_locations(read_table(spark, base_dir, "locations"))


def region_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allocated dollars per state, Unknown bucket included."""
    return totals(spark, base_dir)


def verified_costs(spark: SparkSession, base_dir: str) -> DataFrame:
    """First usable verified deployment cost per state."""
    return verified(spark, base_dir)


def funding_by_technology(spark: SparkSession, base_dir: str) -> DataFrame:
    """National funding by technology, relative to LEO satellite."""
    return ops.funding_by_technology(funding(spark, base_dir))


def award_per_location_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lowest and highest award per GSO satellite location and their ratio."""
    return spread_summary(comparison(spark, base_dir), "provisional_usd_per_gso_location", "state_usps")


def award_source_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """States and median change per award source, plus a total."""
    return ops.award_source_profile(comparison(spark, base_dir))


def reconciliation_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reconciled states by flag, plus a total, with the median % gap of each group."""
    detail = totals(spark, base_dir).checkpoint(eager=True)
    rec = ops.reconcile(detail, comparison(spark, base_dir, region_totals=detail))
    profile = result_profile(rec, "flagged", value="pct_diff")
    return profile.select("flagged", "is_total", "states", F.col("median_value").alias("median_pct_diff"))


VERIFIED_COST_FILE = StructType(
    [StructField(c, StringType()) for c in ("state_usps", "value", "date", "source_file")]
)
#: Headers that the verified cost files use for these columns.
VERIFIED_COST_HEADERS = {
    "state": "state_usps",
    "ntia_total_deployment_cost": "value",
    "ntia_updated_date": "date",
    "as_of_date": "date",
}


def verified_cost_files(spark: SparkSession, csv_dir: str) -> DataFrame:
    """First usable verified cost per state from the CSV files under ``csv_dir``; none without files."""
    try:
        rows = read_csv_tree(
            spark, csv_dir, VERIFIED_COST_FILE, aliases=VERIFIED_COST_HEADERS, state_column=None, line_column="line"
        )
    except FileNotFoundError:
        rows = spark.createDataFrame([], VERIFIED_COST_FILE).withColumn("line", F.lit(0))
    return ops.first_costs(rows.where(F.col("state_usps").isNotNull()))
