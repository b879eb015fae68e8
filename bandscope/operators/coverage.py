"""Coverage operators: which locations have adequate service, who serves them, who is paid to.

A location has adequate service when one filing offers it both speeds of the
standard.  Filings are reduced to one row per location before they meet any
other table, so repeated filings change nothing and a hot state is spread over
tasks by location.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bandscope.functions.codes import WIRED_LABELS
from bandscope.functions.exprs import round_half_even, safe_ratio
from bandscope.operators.market import LEO, technology_label
from bandscope.operators.topn import first_per_group

STANDARD_DOWN_MBPS, STANDARD_UP_MBPS = 100.0, 20.0


def meets_standard(down: str = "max_advertised_download_speed", up: str = "max_advertised_upload_speed") -> Column:
    """Both speeds reach the standard; a missing speed fails."""
    return F.coalesce((F.col(down) >= STANDARD_DOWN_MBPS) & (F.col(up) >= STANDARD_UP_MBPS), F.lit(False))


def coverage_gap(
    offers: DataFrame, funded: DataFrame, excluded: DataFrame, allocations: DataFrame, awards: DataFrame
) -> DataFrame:
    """Per state: locations without adequate service, and the money there is for each.

    ``offers`` are resolved filings.  A gap location is funded when ``funded``
    has its ``location_id``, else excluded when ``excluded`` has it, else open.
    ``allocations`` (``amount``) and ``awards`` hold at most one row per state.
    """
    locations = offers.groupBy("state_usps", "location_id").agg(F.bool_or(meets_standard()).alias("served"))
    decided = (
        funded.select("location_id", F.lit(True).alias("funded"))
        .unionByName(excluded.select("location_id", F.lit(False).alias("funded")))
        .where(F.col("location_id").isNotNull())
        .groupBy("location_id")
        .agg(F.bool_or("funded").alias("funded"))
    )
    gap = ~F.col("served")
    counts = (
        locations.join(decided, ["location_id"], "left")
        .groupBy("state_usps")
        .agg(
            F.count(F.lit(1)).alias("locations"),
            F.count_if(gap).alias("gap_locations"),
            F.count_if(gap & F.col("funded")).alias("gap_funded"),
            F.count_if(gap & ~F.col("funded")).alias("gap_excluded"),
            F.count_if(gap & F.col("funded").isNull()).alias("gap_open"),
        )
    )
    money = counts.join(
        allocations.select("state_usps", F.col("amount").alias("original_allocation_usd")), ["state_usps"], "left"
    ).join(awards.select("state_usps", "provisional_award_usd"), ["state_usps"], "left")

    def per_gap_location(amount: str) -> Column:
        return round_half_even(safe_ratio(amount, "gap_locations"), 2)

    return money.select(
        *counts.columns,
        round_half_even(safe_ratio("gap_locations", "locations") * 100.0, 1).alias("gap_pct"),
        "original_allocation_usd",
        "provisional_award_usd",
        per_gap_location("original_allocation_usd").alias("allocation_usd_per_gap_location"),
        per_gap_location("provisional_award_usd").alias("award_usd_per_gap_location"),
    )


def funded_overlap(projects: DataFrame, locations: DataFrame, offers: DataFrame) -> DataFrame:
    """Per (state, funded technology): subsidised locations that have adequate service already.

    Every location row carries an equal part of its project's dollars.  Rows are
    summed per location first, then matched with the locations that resolved
    filings serve, in whatever state.
    """
    shares = projects.join(locations.groupBy("project_id").agg(F.count(F.lit(1)).alias("_rows")), ["project_id"]).select(
        "project_id",
        F.col("state").alias("state_usps"),
        (F.coalesce("bead_support", F.lit(0.0)) / F.col("_rows")).alias("usd"),
    )
    funded = (
        locations.select("project_id", "location_id", technology_label("technology").alias("technology_label"))
        .join(shares, ["project_id"])
        .groupBy("state_usps", "technology_label", "location_id")
        .agg(F.sum("usd").alias("usd"))
    )
    served = (
        offers.where(meets_standard()).groupBy("location_id").agg(F.bool_and(F.col("technology_label") == LEO).alias("leo_only"))
    )
    is_served = F.col("leo_only").isNotNull()
    return (
        funded.join(served, ["location_id"], "left")
        .groupBy("state_usps", "technology_label")
        .agg(
            F.count(F.lit(1)).alias("funded_locations"),
            F.count_if(is_served).alias("served_locations"),
            F.count_if("leo_only").alias("leo_only_locations"),
            F.sum("usd").alias("support_usd"),
            F.sum(F.when(is_served, F.col("usd")).otherwise(0.0)).alias("served_support_usd"),
        )
    )


def _plain_name(name: Column) -> Column:
    """A name without case, outer white space and repeated spaces."""
    return F.lower(F.regexp_replace(F.regexp_replace(name, r"^\s+|\s+$", ""), " +", " "))


def largest_providers(offers: DataFrame, researched: DataFrame, labels: Sequence[str] = WIRED_LABELS) -> DataFrame:
    """Per (state, wired technology): the provider with the most locations, beside the researched one.

    Ties go to the lowest provider id.  The provider's name is the brand on most
    of its filings there, ties to the first in code-point order.  ``agrees`` says
    whether any of its brands is the researched provider.
    """
    keys = ["state_usps", "technology_label"]
    wired = offers.where(F.col("technology_label").isin(list(labels)))
    reach = wired.groupBy(*keys, "provider_id").agg(F.count_distinct("location_id").alias("provider_locations"))
    largest = first_per_group(reach, keys, [F.col("provider_locations").desc(), F.col("provider_id").asc()])
    everywhere = offers.groupBy("state_usps").agg(F.count_distinct("location_id").alias("_locations"))
    known = researched.groupBy("state_usps", F.col("technology").alias("technology_label")).agg(
        F.min("provider").alias("researched_provider")
    )
    brands = wired.groupBy(*keys, "provider_id", "brand_name").agg(F.count(F.lit(1)).alias("n"))
    named = (
        brands.join(largest, [*keys, "provider_id"])
        .join(known, keys, "left")
        .groupBy(*keys, "provider_id", "provider_locations", "researched_provider")
        .agg(
            F.min(F.struct((-F.col("n")).alias("order"), "brand_name"))["brand_name"].alias("provider"),
            F.bool_or(_plain_name(F.col("brand_name")) == _plain_name(F.col("researched_provider"))).alias("agrees"),
        )
    )
    return named.join(everywhere, ["state_usps"]).select(
        *keys,
        "provider_id",
        "provider",
        "provider_locations",
        round_half_even(safe_ratio("provider_locations", "_locations") * 100.0, 1).alias("coverage_pct"),
        "researched_provider",
        "agrees",
    )
