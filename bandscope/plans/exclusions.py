"""Jobs over locations left out of subsidy funding."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from bandscope.operators import exclusions as ops
from bandscope.operators.claims import claim_summary, excluded_locations
from bandscope.plans.market import offers_resolved
from bandscope.sinks.tables import output_root, publish, scratch_path
from bandscope.sources.tables import read_table


def counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.exclusion_counts(read_table(spark, base_dir, "unfunded"))


def exclusion_summary_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the per-state reason table and the national reason table.

    Both are derived from one pre-aggregated scan, which is written once
    under the output root and read by both tables.
    """
    root = output_root(spark, out_dir, base_dir)
    pre = publish(counts(spark, base_dir), f"{root}/unfunded_counts")
    # The two tables read the same small published counts; write them concurrently.
    with ThreadPoolExecutor(max_workers=2) as pool:
        overall = pool.submit(publish, ops.exclusions_overall(pre), f"{root}/exclusions_overall")
        by_state = pool.submit(publish, ops.exclusions_by_state(pre), f"{root}/exclusions_by_state")
        overall.result()
        return by_state.result()


def exclusion_claims_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish how far filings and awards support each state's exclusion reasons, and the doubtful locations."""
    root = output_root(spark, out_dir, base_dir)
    funded = read_table(spark, base_dir, "locations").join(read_table(spark, base_dir, "projects"), ["project_id"], "left_semi")
    facts = excluded_locations(read_table(spark, base_dir, "unfunded"), offers_resolved(spark, base_dir), funded)
    facts = publish(facts, scratch_path(spark, "excluded-locations"))
    publish(facts.where("doubtful").select("state_usps", "reason", "location_id"), f"{root}/doubtful_exclusions")
    return publish(claim_summary(facts), f"{root}/exclusion_claims")


def exclusions_overall(spark: SparkSession, base_dir: str) -> DataFrame:
    """National counts and shares by reason."""
    return ops.exclusions_overall(counts(spark, base_dir))


def reason_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shares and states touched by grouped reason."""
    return ops.reason_groups(counts(spark, base_dir))
