"""Market operators: availability summary, plan prices and cost per Mbps.

The only large input is the offers table; it is reduced to one row per
(state, technology label, brand, download, upload) with a count before any
shuffle-heavy work, so everything after the first aggregation handles a few
thousand rows whatever the scale.  Price tables are fixed-size dimensions
and the per-label or per-(state, label) picks made from them are bounded by
the label set, so they are broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bandscope.functions.codes import (
    OTHER_LABEL,
    PLAN_SLUG_LABELS,
    TECHNOLOGY_LABELS,
    WIRED_LABELS,
)
from bandscope.functions.exprs import lookup, nan_to_null, round_half_even, safe_ratio
from bandscope.operators.topn import first_per_group

LEO = "LEO Satellite"
GSO = "GSO Satellite"

SUMMARY_COLUMNS = [
    "state_usps",
    "technology_label",
    "locations_served",
    "unique_providers",
    "median_max_down_mbps",
    "median_max_up_mbps",
]

COST_COLUMNS = SUMMARY_COLUMNS + [
    "provider",
    "plan",
    "monthly_price_usd",
    "advertised_mbps_down",
    "cost_per_advertised_mbps_usd",
    "price_basis",
    "cost_per_fcc_median_mbps_usd",
]


def technology_label(code: Column | str) -> Column:
    """Published label of a technology code; unknown codes are ``Other``."""
    return lookup(code, TECHNOLOGY_LABELS, OTHER_LABEL)


def filing_state(state: Column | str = "state_usps", source_file: Column | str = "source_file") -> Column:
    """The filing's state, or the upper-cased folder prefix of its file when missing."""
    state = F.col(state) if isinstance(state, str) else state
    source_file = F.col(source_file) if isinstance(source_file, str) else source_file
    return F.coalesce(state, F.upper(F.substring_index(source_file, "_", 1)))


def resolve_offers(offers: DataFrame) -> DataFrame:
    """One row per filing row with its resolved state and label, speeds as doubles.

    NaN speeds become null so that medians skip them like missing values.
    """
    return offers.select(
        filing_state().alias("state_usps"),
        "provider_id",
        "brand_name",
        "location_id",
        "technology",
        technology_label("technology").alias("technology_label"),
        nan_to_null(F.col("max_advertised_download_speed").cast("double")).alias("max_advertised_download_speed"),
        nan_to_null(F.col("max_advertised_upload_speed").cast("double")).alias("max_advertised_upload_speed"),
    )


def technology_summary(resolved: DataFrame) -> DataFrame:
    """Per (state, technology label): rows, distinct brands and exact median speeds.

    Stage one counts identical (state, label, brand, down, up) rows with a
    map-side partial aggregate, which collapses a hot provider or state to
    one row per distinct combination per task.  Stage two takes exact
    interpolated medians with ``percentile(x, 0.5, count)`` over those
    weighted rows, so no group ever buffers its raw rows.  Distinct brands
    are counted as the size of the group's brand set (brands per state and
    technology are few), which keeps stage two to one shuffle instead of the
    two that a distinct-count rewrite adds.
    """
    return summary_from_weighted(weighted_offers(resolved))


_DOWN, _UP = "max_advertised_download_speed", "max_advertised_upload_speed"


def weighted_offers(resolved: DataFrame) -> DataFrame:
    """Identical (state, label, brand, down, up) rows counted into ``_n``.

    Weighted rows of different row sets can be concatenated and summarised
    together, which is how the streaming refresh keeps its landed state small.
    """
    return resolved.groupBy("state_usps", "technology_label", "brand_name", _DOWN, _UP).agg(
        F.count(F.lit(1)).alias("_n")
    )


def merge_weighted(weighted: DataFrame) -> DataFrame:
    """Weighted rows of several row sets as one set."""
    return weighted.groupBy(*(c for c in weighted.columns if c != "_n")).agg(F.sum("_n").alias("_n"))


def summary_from_weighted(weighted: DataFrame) -> DataFrame:
    """The availability summary from weighted rows (see :func:`weighted_offers`)."""
    return weighted.groupBy("state_usps", "technology_label").agg(
        F.sum("_n").alias("locations_served"),
        F.size(F.collect_set("brand_name")).cast("long").alias("unique_providers"),
        F.percentile(_DOWN, F.lit(0.5), F.col("_n")).alias("median_max_down_mbps"),
        F.percentile(_UP, F.lit(0.5), F.col("_n")).alias("median_max_up_mbps"),
    ).select(*SUMMARY_COLUMNS)


def cheapest_plan(plans: DataFrame) -> DataFrame:
    """National plan per technology label: the lowest monthly price.

    Candidates need a price, an advertised speed and a slug with a label.
    Ties go to the first row in stored order (``_file``, ``_row``).
    """
    cands = plans.select(
        lookup("technology", PLAN_SLUG_LABELS).alias("technology_label"),
        "provider",
        "plan",
        "monthly_price_usd",
        "advertised_mbps_down",
        "_file",
        "_row",
    ).where(
        F.col("technology_label").isNotNull()
        & F.col("monthly_price_usd").isNotNull()
        & F.col("advertised_mbps_down").isNotNull()
    )
    best = first_per_group(
        cands,
        ["technology_label"],
        [F.col("monthly_price_usd").asc(), F.col("_file").asc(), F.col("_row").asc()],
    )
    return best.select("technology_label", "provider", "plan", "monthly_price_usd", "advertised_mbps_down")


def local_prices(top_providers: DataFrame, provider_prices: DataFrame, labels: Sequence[str] = WIRED_LABELS) -> DataFrame:
    """Each state's top wired provider with its researched plan price.

    Exact match on (provider, label); only matches with a price give a row.
    Both inputs hold copies per key, so each is reduced to one row per key.
    """
    top = (
        top_providers.where(F.col("technology").isin(list(labels)))
        .select("state_usps", F.col("technology").alias("technology_label"), "provider")
        .dropDuplicates(["state_usps", "technology_label"])
    )
    prices = (
        provider_prices.where(F.col("monthly_price_usd").isNotNull())
        .select(
            "provider",
            F.col("technology").alias("technology_label"),
            "plan",
            "monthly_price_usd",
            "advertised_mbps_down",
        )
        .dropDuplicates(["provider", "technology_label"])
    )
    return top.join(prices, ["provider", "technology_label"], "inner").select(
        "state_usps", "technology_label", "provider", "plan", "monthly_price_usd", "advertised_mbps_down"
    )


def benchmark_price(plans: DataFrame, slug: str = "leo_satellite", provider: str = "Lumora Orbital") -> DataFrame:
    """One row: the cheapest monthly price of one provider's plans for one slug.

    A plan without an advertised speed still counts; null when none qualifies.
    """
    return plans.where(
        (F.col("technology") == slug) & (F.col("provider") == provider) & F.col("monthly_price_usd").isNotNull()
    ).agg(F.min("monthly_price_usd").cast("double").alias("benchmark_monthly_usd"))


def attach_prices(summary: DataFrame, national: DataFrame, local: DataFrame) -> DataFrame:
    """Cost comparison: a local or national plan on every summary row, and unit costs.

    A local plan replaces provider, plan, price and speed together (a null
    local speed stays null); otherwise the national plan's values are used.
    Unit costs are rounded to 3 places and null on a zero divisor.
    National plans are one per label and local prices one per (state,
    wired label), both bounded by the label set, so both are broadcast.
    """
    offer = ["provider", "plan", "monthly_price_usd", "advertised_mbps_down"]
    nat = national.select("technology_label", F.struct(*offer).alias("_nat"))
    loc = local.select("state_usps", "technology_label", F.struct(*offer).alias("_loc"))
    joined = summary.join(F.broadcast(nat), ["technology_label"], "left").join(
        F.broadcast(loc), ["state_usps", "technology_label"], "left"
    )
    chosen = F.when(F.col("_loc").isNotNull(), F.col("_loc")).otherwise(F.col("_nat"))
    basis = F.when(F.col("_loc").isNotNull(), F.lit("state_provider")).when(
        F.col("_nat").isNotNull(), F.lit("national")
    )
    priced = joined.select(*SUMMARY_COLUMNS, chosen.alias("_plan"), basis.alias("price_basis"))
    price = F.col("_plan.monthly_price_usd")
    return priced.select(
        *SUMMARY_COLUMNS,
        F.col("_plan.provider").alias("provider"),
        F.col("_plan.plan").alias("plan"),
        price.alias("monthly_price_usd"),
        F.col("_plan.advertised_mbps_down").alias("advertised_mbps_down"),
        round_half_even(safe_ratio(price, "_plan.advertised_mbps_down"), 3).alias("cost_per_advertised_mbps_usd"),
        "price_basis",
        round_half_even(safe_ratio(price, "median_max_down_mbps"), 3).alias("cost_per_fcc_median_mbps_usd"),
    )


def cheapest_technology(costs: DataFrame) -> DataFrame:
    """Per state, the technology with the lowest cost per median Mbps.

    Ties go to more locations served, then to the alphabetically first label.
    """
    cands = costs.where(F.col("cost_per_fcc_median_mbps_usd").isNotNull())
    best = first_per_group(
        cands,
        ["state_usps"],
        [
            F.col("cost_per_fcc_median_mbps_usd").asc(),
            F.col("locations_served").desc(),
            F.col("technology_label").asc(),
        ],
    )
    return best.select(
        "state_usps",
        F.col("technology_label").alias("cheapest_technology"),
        F.col("cost_per_fcc_median_mbps_usd").alias("cheapest_cost_per_mbps_usd"),
    )


def speed_standard_check(summary: DataFrame, down: float = 100.0, up: float = 20.0) -> DataFrame:
    """Per label, the states whose medians meet ``down``/``up`` Mbps (a null median fails)."""
    meets = (F.col("median_max_down_mbps") >= down) & (F.col("median_max_up_mbps") >= up)
    return summary.groupBy("technology_label").agg(
        F.count_if(F.coalesce(meets, F.lit(False))).alias("states_meeting"),
        F.count(F.lit(1)).alias("states_total"),
    )


def cheaper_than_benchmark(costs: DataFrame, benchmark_label: str = LEO) -> DataFrame:
    """Rows whose cost per median Mbps is strictly below the state's benchmark label."""
    cost = F.col("cost_per_fcc_median_mbps_usd")
    bench = F.max(F.when(F.col("technology_label") == benchmark_label, cost)).over(Window.partitionBy("state_usps"))
    with_bench = costs.select("state_usps", "technology_label", cost.alias("cost_per_fcc_median_mbps_usd"), bench.alias("leo_cost_per_mbps_usd"))
    return with_bench.where(
        (F.col("technology_label") != benchmark_label)
        & F.col("cost_per_fcc_median_mbps_usd").isNotNull()
        & F.col("leo_cost_per_mbps_usd").isNotNull()
        & (F.col("cost_per_fcc_median_mbps_usd") < F.col("leo_cost_per_mbps_usd"))
    )


def state_unit_costs(costs: DataFrame, labels: Sequence[str]) -> Column:
    """Lowest cost per median Mbps among ``labels`` (an aggregate, use per state)."""
    return F.min(F.when(F.col("technology_label").isin(list(labels)), F.col("cost_per_fcc_median_mbps_usd")))


def cost_premium(costs: DataFrame, comparisons: dict[str, tuple[Sequence[str], Sequence[str]]], names: DataFrame) -> DataFrame:
    """Spread across states of the ratio of one label set's unit cost to another's.

    ``comparisons`` maps a name to (numerator labels, denominator labels);
    each side is the state's lowest cost among its labels.  A state counts
    when both sides are non-null and the divisor is above 0.  ``names`` is a
    one-column frame of the comparison names, so an empty comparison still
    gives a row.
    """
    per_state = costs.groupBy("state_usps").agg(
        *[
            F.struct(
                state_unit_costs(costs, num).alias("num"),
                state_unit_costs(costs, den).alias("den"),
            ).alias(name)
            for name, (num, den) in comparisons.items()
        ]
    )
    pairs = F.array(
        *[
            F.struct(F.lit(name).alias("comparison"), F.col(f"`{name}`.num").alias("num"), F.col(f"`{name}`.den").alias("den"))
            for name in comparisons
        ]
    )
    long = per_state.select("state_usps", F.inline(pairs)).where(
        F.col("num").isNotNull() & F.col("den").isNotNull() & (F.col("den") > 0)
    ).select("comparison", "state_usps", (F.col("num") / F.col("den")).alias("ratio"))
    ratio = F.col("ratio")
    stats = long.groupBy("comparison").agg(
        F.count(F.lit(1)).alias("states"),
        F.min(F.struct(ratio.alias("v"), F.col("state_usps").alias("k"))).alias("_lo"),
        F.median(ratio).alias("median_ratio"),
        F.min(F.struct((-ratio).alias("v"), F.col("state_usps").alias("k"))).alias("_hi"),
        F.count_if(ratio > 1).alias("wins"),
    )
    return names.join(stats, ["comparison"], "left").select(
        "comparison",
        F.coalesce("states", F.lit(0)).cast("long").alias("states"),
        F.col("_lo.v").alias("min_ratio"),
        F.col("_lo.k").alias("min_state"),
        "median_ratio",
        (-F.col("_hi.v")).alias("max_ratio"),
        F.col("_hi.k").alias("max_state"),
        F.coalesce("wins", F.lit(0)).cast("long").alias("wins"),
    )


def compare_regions(costs: DataFrame, a: str, b: str) -> DataFrame:
    """Two states' figures side by side for every label either has."""
    two = costs.where(F.col("state_usps").isin(a, b))

    def pick(state: str, column: str) -> Column:
        return F.max(F.when(F.col("state_usps") == state, F.col(column)))

    return two.groupBy("technology_label").agg(
        pick(a, "locations_served").alias("a_locations_served"),
        pick(b, "locations_served").alias("b_locations_served"),
        pick(a, "median_max_down_mbps").alias("a_median_max_down_mbps"),
        pick(b, "median_max_down_mbps").alias("b_median_max_down_mbps"),
        pick(a, "cost_per_fcc_median_mbps_usd").alias("a_cost_per_mbps_usd"),
        pick(b, "cost_per_fcc_median_mbps_usd").alias("b_cost_per_mbps_usd"),
    )


def rank_costs(costs: DataFrame) -> DataFrame:
    """Position of each label within its state, cheapest first, unpriced last."""
    w = Window.partitionBy("state_usps").orderBy(
        F.col("cost_per_fcc_median_mbps_usd").asc_nulls_last(), F.col("technology_label").asc()
    )
    return costs.select(
        "state_usps",
        "technology_label",
        "cost_per_fcc_median_mbps_usd",
        F.row_number().over(w).alias("cost_rank"),
    )


def affordability(costs: DataFrame, income: DataFrame) -> DataFrame:
    """Plan price as a share of monthly median household income, 2 places.

    ``income`` holds one row per state, bounded by the number of states, so
    it is broadcast.
    """
    priced = costs.where(F.col("monthly_price_usd").isNotNull()).select(
        "state_usps", "technology_label", "monthly_price_usd"
    )
    inc = income.select("state_usps", "median_household_income_usd", F.col("year").alias("income_year"))
    joined = priced.join(F.broadcast(inc), ["state_usps"], "inner")
    share = F.col("monthly_price_usd") / (F.col("median_household_income_usd") / 12.0) * 100.0
    return joined.select(
        "state_usps",
        "technology_label",
        "monthly_price_usd",
        "median_household_income_usd",
        "income_year",
        round_half_even(share, 2).alias("affordability_pct"),
    )
