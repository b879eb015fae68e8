"""Partition refresh jobs: recompute chosen states and replace only their rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandscope.operators import market as ops
from bandscope.sinks.tables import output_root, publish, published_run, replace_partitions
from bandscope.sources.tables import read_table
from bandscope.sources.csv_files import read_csv_tree
from bandscope.sources.tables import INPUT_SCHEMAS
from bandscope.sources.zipped import read_zipped_offers


def states_summary(offers: DataFrame, states: Sequence[str]) -> DataFrame:
    """Availability summary of the chosen states only, from all of their rows.

    The raw ``state_usps`` predicate is pushed into the scan (rows with a
    null state are kept for the folder fallback); the resolved state then
    decides.
    """
    pre = offers.where(F.col("state_usps").isin(list(states)) | F.col("state_usps").isNull())
    resolved = ops.resolve_offers(pre).where(F.col("state_usps").isin(list(states)))
    return ops.technology_summary(resolved)


def refresh_states(
    spark: SparkSession,
    offers: DataFrame,
    table: str,
    states: Sequence[str] = ("AR", "KS"),
) -> DataFrame:
    """Recompute the chosen states' summary rows and replace only their partitions.

    Other states' rows are untouched, a label a state no longer has
    disappears, the table is created when absent, and a rerun changes
    nothing.  Returns the whole table after the refresh.
    """
    fresh = states_summary(offers, states)
    return replace_partitions(spark, table, fresh, ["state_usps"], [(s,) for s in states])


def state_summary_refresh(
    spark: SparkSession,
    base_dir: str,
    table: str | None = None,
    states: Sequence[str] = ("AR", "KS"),
    out_dir: str | None = None,
) -> DataFrame:
    """Refresh the published availability summary for ``states`` from the offers under ``base_dir``."""
    if table is None:
        published = f"{output_root(spark, out_dir, base_dir)}/availability_summary"
        table = published_run(spark, published) or published
    return refresh_states(spark, read_table(spark, base_dir, "offers"), table, states)


def zipped_offer_ingest(spark: SparkSession, archives_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land offers delivered as zip archives of CSV files as one table, partitioned by state."""
    offers = read_zipped_offers(spark, archives_dir)
    return publish(ops.resolve_offers(offers), f"{output_root(spark, out_dir, archives_dir)}/offers_from_archives", partition_by=["state_usps"])


def csv_offer_ingest(spark: SparkSession, csv_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land offers filed as CSV files under ``csv_dir`` (headers may differ) as one table by state."""
    offers = read_csv_tree(spark, csv_dir, INPUT_SCHEMAS["offers"])
    return publish(ops.resolve_offers(offers), f"{output_root(spark, out_dir, csv_dir)}/offers_from_csv", partition_by=["state_usps"])
