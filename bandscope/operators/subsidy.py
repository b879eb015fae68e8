"""Subsidy operators: split project dollars over technologies, resolve awards, reconcile.

Locations are the large input.  They are reduced to one count per
(project, technology) with a map-side partial aggregate before any join, so
a project holding a third of all locations costs one row per map task.
Money is summed as whole micro-dollars or cents (longs), so totals are exact
and independent of how rows are partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bandscope.functions.codes import UNKNOWN_PROJECT_LABEL
from bandscope.functions.exprs import (
    cents_to_usd,
    micros_to_cents,
    pct_change,
    round_half_even,
    safe_ratio,
    to_cents,
    to_micros,
)
from bandscope.operators.market import technology_label
from bandscope.operators.topn import first_per_group, result_profile

ENTRY_COLUMNS = [
    "project_id",
    "state_usps",
    "technology",
    "technology_label",
    "locations",
    "location_share",
    "bead_support_share_usd",
]


def fail_when(condition: Column, message: Column) -> Column:
    """A filter predicate that raises ``message`` on rows where ``condition`` holds.

    Used inside ``where`` so that column pruning cannot drop the check.
    """
    return F.when(condition, F.raise_error(message)).otherwise(F.lit(True))


def location_counts(locations: DataFrame) -> DataFrame:
    """Rows per (project, technology), every row counted, repeats included."""
    return locations.groupBy("project_id", "technology").agg(F.count(F.lit(1)).alias("locations"))


def allocate(projects: DataFrame, counts: DataFrame) -> DataFrame:
    """One entry per (project, technology) with its share of locations and dollars.

    Counts of projects missing from ``projects`` are dropped.  A project with
    no location rows gets one entry with a null technology, the Unknown
    label, 0 locations, share 1 and its whole amount.  A null amount counts
    as 0 dollars.

    Each project's (technology, count) pairs are gathered into one small
    array (bounded by the technology codes), joined to the project once and
    exploded; a project without pairs explodes to its Unknown entry.  The
    counts are therefore read once, with no separate anti-join.
    """
    proj = projects.select(
        "project_id",
        F.col("state").alias("state_usps"),
        F.coalesce(F.col("bead_support"), F.lit(0.0)).alias("_usd"),
    )
    per_project = counts.groupBy("project_id").agg(
        F.collect_list(F.struct("technology", "locations")).alias("_techs")
    )
    total = F.aggregate("_techs", F.lit(0).cast("long"), lambda acc, t: acc + t["locations"])
    rows = proj.join(per_project, ["project_id"], "left").select(
        "project_id", "state_usps", "_usd", total.alias("_total"), F.explode_outer("_techs").alias("_t")
    )
    unknown = F.col("_t").isNull()
    share = F.when(unknown, F.lit(1.0)).otherwise(F.col("_t.locations") / F.col("_total"))
    return rows.select(
        "project_id",
        "state_usps",
        F.col("_t.technology").alias("technology"),
        F.when(unknown, F.lit(UNKNOWN_PROJECT_LABEL)).otherwise(technology_label("_t.technology")).alias("technology_label"),
        F.coalesce(F.col("_t.locations"), F.lit(0).cast("long")).alias("locations"),
        share.alias("location_share"),
        (F.col("_usd") * share).alias("bead_support_share_usd"),
    )


def funding_summary(entries: DataFrame) -> DataFrame:
    """Per (state, label): distinct projects, locations and dollars, and dollars per location.

    Each entry's dollars are rounded to whole micro-dollars and summed as
    longs, then rounded half to even to cents.  Dollars per location is null
    for the Unknown label and for 0 locations.
    """
    agg = entries.groupBy("state_usps", "technology_label").agg(
        F.count_distinct("project_id").alias("project_count"),
        F.sum("locations").alias("locations_funded"),
        F.sum(to_micros("bead_support_share_usd")).alias("_micros"),
    )
    usd = cents_to_usd(micros_to_cents("_micros"))
    per_location = F.when(
        F.col("technology_label") != UNKNOWN_PROJECT_LABEL,
        round_half_even(safe_ratio(usd, "locations_funded"), 2),
    )
    return agg.select(
        "state_usps",
        "technology_label",
        "project_count",
        "locations_funded",
        usd.alias("bead_support_usd"),
        per_location.alias("usd_per_funded_location"),
    )


def region_totals(funding: DataFrame) -> DataFrame:
    """Per state: the exact sum of its already-rounded dollars, Unknown included."""
    return funding.groupBy("state_usps").agg(cents_to_usd(F.sum(to_cents("bead_support_usd"))).alias("total_usd"))


def multi_project_locations(locations: DataFrame) -> DataFrame:
    """Location ids filed under more than one distinct project."""
    pairs = locations.select("location_id", "project_id").distinct()
    return (
        pairs.groupBy("location_id")
        .agg(F.count("project_id").alias("project_count"))
        .where(F.col("project_count") > 1)
    )


def unattributed_projects(projects: DataFrame, locations: DataFrame) -> DataFrame:
    """Projects with no location rows at all, with their amount (null kept)."""
    filed = locations.select("project_id").distinct()
    return projects.join(filed, ["project_id"], "left_anti").select(
        "project_id", F.col("state").alias("state_usps"), "bead_support"
    )


def figure_rows(state_figures: DataFrame, figure: str, prefer: str = "state_usps") -> DataFrame:
    """Rows of one published figure with their state from either header.

    Files carry the state under ``state_usps`` or ``state``; ``prefer`` names
    the header used when a row has both.
    """
    other = "state" if prefer == "state_usps" else "state_usps"
    return state_figures.where(F.col("figure") == figure).withColumn(
        "state_usps", F.coalesce(F.col(prefer), F.col(other))
    )


def verified_costs(state_figures: DataFrame) -> DataFrame:
    """First usable verified deployment cost per state, by file then line.

    Amounts of exactly ``?`` are dropped; any other amount that does not
    parse as a number fails the job, naming it.
    """
    return first_costs(figure_rows(state_figures, "verified_deployment_cost", prefer="state"))


def first_costs(rows: DataFrame) -> DataFrame:
    """The first row per state whose ``value`` is not ``?``, by ``source_file`` then ``line``."""
    rows = rows.where(F.col("value") != "?")
    parsed = F.col("value").try_cast("double")
    checked = rows.withColumn("_amount", parsed).where(
        fail_when(F.col("_amount").isNull(), F.concat(F.lit("verified cost is not a number: "), F.col("value")))
    )
    first = first_per_group(checked, ["state_usps"], [F.col("source_file").asc(), F.col("line").asc()])
    return first.select(
        "state_usps",
        F.col("_amount").alias("ntia_total_deployment_cost"),
        F.col("date").alias("ntia_updated_date"),
        "source_file",
    )


def first_figure_value(state_figures: DataFrame, figure: str) -> DataFrame:
    """The first row of a figure per state (by file, then line) with its value parsed."""
    rows = figure_rows(state_figures, figure)
    first = first_per_group(rows, ["state_usps"], [F.col("source_file").asc(), F.col("line").asc()])
    return first.select("state_usps", F.col("value").try_cast("double").alias("amount"))


def resolve_awards(required: DataFrame, verified: DataFrame, totals: DataFrame, legacy: DataFrame) -> DataFrame:
    """Each required state's award from the first tier that has the state.

    Tiers in order: verified costs (``ntia_pdf``, rounded to cents, with its
    date), funding totals (``granular_fallback``) and legacy figures
    (``legacy_unverified``).  Presence of the state decides, not its value.
    A state no tier covers fails the job, naming it.
    """
    tiers = (
        verified.select(
            "state_usps",
            F.lit(1).alias("_tier"),
            round_half_even("ntia_total_deployment_cost", 2).alias("provisional_award_usd"),
            F.lit("ntia_pdf").alias("source"),
            F.col("ntia_updated_date"),
        )
        .unionByName(
            totals.select(
                "state_usps",
                F.lit(2).alias("_tier"),
                F.col("total_usd").alias("provisional_award_usd"),
                F.lit("granular_fallback").alias("source"),
                F.lit(None).cast("string").alias("ntia_updated_date"),
            )
        )
        .unionByName(
            legacy.select(
                "state_usps",
                F.lit(3).alias("_tier"),
                F.col("amount").alias("provisional_award_usd"),
                F.lit("legacy_unverified").alias("source"),
                F.lit(None).cast("string").alias("ntia_updated_date"),
            )
        )
    )
    best = tiers.groupBy("state_usps").agg(
        F.min(F.struct("_tier", "provisional_award_usd", "source", "ntia_updated_date")).alias("_best")
    )
    # A figure row without any state names no state to resolve.
    req = required.where(F.col("state_usps").isNotNull()).select("state_usps").distinct()
    joined = req.join(best, ["state_usps"], "left").where(
        fail_when(F.col("_best").isNull(), F.concat(F.lit("no award source covers state "), F.coalesce(F.col("state_usps"), F.lit("null"))))
    )
    return joined.select(
        "state_usps",
        F.col("_best.provisional_award_usd").alias("provisional_award_usd"),
        F.col("_best.source").alias("source"),
        F.col("_best.ntia_updated_date").alias("ntia_updated_date"),
    )


def award_comparison(
    allocations: DataFrame,
    awards: DataFrame,
    gso_locations: DataFrame,
    benchmark: DataFrame,
) -> DataFrame:
    """Award against allocation, per GSO satellite location and in benchmark months.

    ``allocations`` has one row per allocation figure (state_usps, value);
    a row without a state cannot be matched to an award and is left out;
    ``gso_locations`` one row per state (state_usps, locations_served);
    ``benchmark`` is a global aggregate with exactly one row
    (benchmark_monthly_usd), so its value is read once and used as a
    literal.  A state without an award fails the job.
    """
    alloc = allocations.where(F.col("state_usps").isNotNull()).select(
        "state_usps", F.col("value").try_cast("double").alias("original_allocation_usd")
    )
    aw = awards.select(
        "state_usps",
        F.col("provisional_award_usd"),
        F.col("source").alias("provisional_award_source"),
        F.lit(True).alias("_has_award"),
    )
    gso = gso_locations.select("state_usps", F.col("locations_served").alias("gso_satellite_locations"))
    bench_row = benchmark.select("benchmark_monthly_usd").first()
    bench_value = F.lit(bench_row[0] if bench_row else None).cast("double")
    joined = (
        alloc.join(aw, ["state_usps"], "left")
        .where(fail_when(F.col("_has_award").isNull(), F.concat(F.lit("no provisional award for state "), F.coalesce(F.col("state_usps"), F.lit("null")))))
        .join(F.broadcast(gso), ["state_usps"], "left")
        .withColumn("benchmark_monthly_usd", bench_value)
    )
    per_location = round_half_even(safe_ratio("provisional_award_usd", "gso_satellite_locations"), 2)
    return joined.select(
        "state_usps",
        "original_allocation_usd",
        "provisional_award_usd",
        "provisional_award_source",
        round_half_even(pct_change("provisional_award_usd", "original_allocation_usd"), 1).alias("pct_change_vs_original"),
        "gso_satellite_locations",
        per_location.alias("provisional_usd_per_gso_location"),
        round_half_even(safe_ratio(per_location, "benchmark_monthly_usd"), 1).alias(
            "provisional_per_location_months_of_benchmark"
        ),
    )


def reconcile(detail: DataFrame, control: DataFrame, threshold_pct: float = 15.0) -> DataFrame:
    """Per state in both sources: % gap of detail against control, flagged at ``threshold_pct``.

    ``detail`` has (state_usps, total_usd) and ``control`` (state_usps,
    provisional_award_usd).  The flag compares the rounded absolute gap; a
    zero control is flagged when the detail is not zero.
    """
    d = detail.select("state_usps", F.col("total_usd").alias("granular_project_total_usd"))
    c = control.select("state_usps", F.col("provisional_award_usd").alias("site_state_total_usd"))
    both = d.join(c, ["state_usps"], "inner").where(
        F.col("granular_project_total_usd").isNotNull() & F.col("site_state_total_usd").isNotNull()
    )
    pct = round_half_even(pct_change("granular_project_total_usd", "site_state_total_usd"), 1)
    flagged = F.when(F.col("site_state_total_usd") == 0, F.col("granular_project_total_usd") != 0).otherwise(
        F.abs(pct) >= threshold_pct
    )
    return both.select(
        "state_usps",
        "granular_project_total_usd",
        "site_state_total_usd",
        pct.alias("pct_diff"),
        flagged.alias("flagged"),
    )


def funding_by_technology(funding: DataFrame, reference_label: str = "LEO Satellite") -> DataFrame:
    """National locations, share, dollars per location and cost relative to ``reference_label``.

    The per-label table is bounded by the label set, so the national totals
    are taken with a window over that small table.
    """
    per_label = funding.groupBy("technology_label").agg(
        F.sum("locations_funded").alias("locations_funded"),
        F.sum(to_cents("bead_support_usd")).alias("_cents"),
    )
    everything = Window.partitionBy()
    usd = cents_to_usd("_cents")
    per_location = F.when(
        F.col("technology_label") != UNKNOWN_PROJECT_LABEL,
        round_half_even(safe_ratio(usd, "locations_funded"), 2),
    )
    staged = per_label.select(
        "technology_label",
        "locations_funded",
        usd.alias("bead_support_usd"),
        round_half_even(safe_ratio("locations_funded", F.sum("locations_funded").over(everything)) * 100.0, 1).alias(
            "location_share_pct"
        ),
        per_location.alias("usd_per_location"),
    )
    ref = F.max(F.when(F.col("technology_label") == reference_label, F.col("usd_per_location"))).over(everything)
    return staged.withColumn(
        "vs_leo",
        F.when(F.col("usd_per_location") != 0, safe_ratio("usd_per_location", ref)),
    )


def award_source_profile(comparison: DataFrame) -> DataFrame:
    """States and median % change per award source, plus a grand total row."""
    profile = result_profile(comparison, "provisional_award_source", value="pct_change_vs_original")
    return profile.select(
        F.col("provisional_award_source").alias("source"),
        "is_total",
        F.col("rows").alias("states"),
        F.col("median_value").alias("median_pct_change"),
    )


def reconciliation_causes(
    flagged: DataFrame, awards: DataFrame, legacy: DataFrame, funding: DataFrame, unattributed: DataFrame, shared: DataFrame
) -> DataFrame:
    """Per flagged state of :func:`reconcile`: what may explain its gap.

    ``superseded``: the project total is within a dollar of the ``legacy`` award,
    so the projects still carry old figures.  ``unattributed``: projects without
    locations; the gap is also given without their dollars (the Unknown label of
    ``funding``).  ``shared``: ``state_usps`` and ``location_id`` of locations
    filed under several projects.
    """
    unknown = funding.where(F.col("technology_label") == UNKNOWN_PROJECT_LABEL)
    parts = [
        awards.select("state_usps", F.col("source").alias("award_source")),
        legacy.select("state_usps", F.col("amount").alias("legacy_award_usd")),
        unattributed.groupBy("state_usps").agg(F.count(F.lit(1)).alias("unattributed_projects")),
        unknown.select("state_usps", F.col("bead_support_usd").alias("unattributed_usd")),
        shared.groupBy("state_usps").agg(F.count_distinct("location_id").alias("shared_locations")),
    ]
    known = flagged
    for part in parts:
        known = known.join(part, ["state_usps"], "left")
    none = F.lit(0).cast("long")
    without = F.col("granular_project_total_usd") - F.coalesce("unattributed_usd", F.lit(0.0))
    return known.select(
        "state_usps",
        "granular_project_total_usd",
        "site_state_total_usd",
        "pct_diff",
        "award_source",
        "legacy_award_usd",
        (F.abs(F.col("granular_project_total_usd") - F.col("legacy_award_usd")) < 1).alias("superseded"),
        F.coalesce("unattributed_projects", none).alias("unattributed_projects"),
        F.coalesce("unattributed_usd", F.lit(0.0)).alias("unattributed_usd"),
        round_half_even(pct_change(without, "site_state_total_usd"), 1).alias("pct_diff_attributed"),
        F.coalesce("shared_locations", none).alias("shared_locations"),
    )
