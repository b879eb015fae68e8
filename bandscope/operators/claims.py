"""Test what the exclusion list and the award list claim against the filings.

Both questions are about single locations, so filings are first reduced to one
row per location (and company); a hot state or company is spread by location.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bandscope.functions.exprs import nan_to_null, safe_ratio
from bandscope.operators.coverage import meets_standard
from bandscope.sinks.tables import publish, scratch_path

SATELLITE_CODES = (60, 61)
#: Reasons that a filing contradicts: there is no real location.
NO_LOCATION_REASONS = (3,)
#: Reasons that only adequate service supports: it exists, or comes on request.
SERVICE_REASONS = (5, 6)

#: Legal forms that end a company's name without telling companies apart.
COMPANY_ENDINGS = ("llc", "inc", "holdings", "cooperative", "electric membership corporation")


def excluded_locations(unfunded: DataFrame, offers: DataFrame, funded: DataFrame) -> DataFrame:
    """Each excluded location once per (state, reason), with what other tables say about it.

    ``filed``: any filing names it, in whatever state.  ``served``: one offers it
    adequate service.  ``satellite_only``: only satellites do.  ``funded``:
    ``funded`` has its ``location_id``.  ``doubtful``: these facts speak against
    the reason.  Rows without a location or a state are left out.
    """
    claims = (
        unfunded.where(F.col("location_id").isNotNull() & F.col("state").isNotNull())
        .select(F.col("state").alias("state_usps"), "reason", "location_id")
        .distinct()
    )
    by_satellite = F.coalesce(F.col("technology").isin(*SATELLITE_CODES), F.lit(False))
    service = offers.groupBy("location_id").agg(
        F.bool_or(meets_standard()).alias("served"),
        (~F.bool_or(meets_standard() & ~by_satellite)).alias("no_other"),
    )
    paid = funded.select("location_id").distinct().withColumn("funded", F.lit(True))
    known = claims.join(service, ["location_id"], "left").join(paid, ["location_id"], "left")
    facts = known.select(
        "state_usps",
        "reason",
        "location_id",
        F.col("served").isNotNull().alias("filed"),
        F.coalesce("served", F.lit(False)).alias("served"),
        F.coalesce(F.col("served") & F.col("no_other"), F.lit(False)).alias("satellite_only"),
        F.coalesce("funded", F.lit(False)).alias("funded"),
    )
    contradicted = (F.col("reason").isin(*NO_LOCATION_REASONS) & F.col("filed")) | (
        F.col("reason").isin(*SERVICE_REASONS) & ~F.col("served")
    )
    return facts.withColumn("doubtful", F.col("funded") | F.coalesce(contradicted, F.lit(False)))


def claim_summary(excluded: DataFrame) -> DataFrame:
    """Per (state, reason): how many of the :func:`excluded_locations` each fact holds for."""
    facts = ("filed", "served", "satellite_only", "funded", "doubtful")
    counts = excluded.groupBy("state_usps", "reason").agg(
        F.count(F.lit(1)).alias("locations"), *(F.count_if(fact).alias(f"{fact}_locations") for fact in facts)
    )
    return counts.withColumn("doubtful_pct", safe_ratio("doubtful_locations", "locations") * 100.0)


def company_name(name: Column) -> Column:
    """A company's name without case, full stops, commas, spare white space and legal forms at its end.

    A name made of legal forms alone keeps its first one.
    """
    plain = F.trim(F.regexp_replace(F.regexp_replace(F.lower(name), "[.,]", ""), r"\s+", " "))
    return F.regexp_replace(plain, f"( ({'|'.join(COMPANY_ENDINGS)}))+$", "")


def company_offers(offers: DataFrame, projects: DataFrame) -> DataFrame:
    """Locations that companies with projects file, per state, and whether each has adequate service.

    Names are compared once per brand, not once per filing; a semi-join with the
    winners would move below the distinct brands and compare every filing's name.
    The winners' brands are stored, so Spark knows how small they are and sends
    them to the filings; dealing filings by brand would give a large brand's to one task.
    """
    winners = projects.select(company_name(F.col("subgrantee")).alias("company")).distinct()
    # Never null, or Spark would test each filing's compared name for null before it takes distinct brands.
    company = F.coalesce(company_name(F.col("brand_name")), F.lit(""))
    brands = offers.select("brand_name").distinct().withColumn("company", company)
    winning = publish(brands.join(winners, ["company"]), scratch_path(offers.sparkSession, "winning-brands"))
    return (
        offers.join(winning, ["brand_name"])
        .groupBy("company", "state_usps", "location_id")
        .agg(F.bool_or(meets_standard()).alias("served"))
    )


def award_winners(projects: DataFrame, locations: DataFrame, filed: DataFrame) -> DataFrame:
    """Per (company, state): its projects, dollars and funded locations, beside what it files there.

    ``filed`` comes from :func:`company_offers` and is read twice.  A company is
    a newcomer where it files no location; a funded location is self-served when
    the company itself has adequate service there already.
    """
    keys = ["company", "state_usps"]
    won = projects.select(
        company_name(F.col("subgrantee")).alias("company"),
        F.col("state").alias("state_usps"),
        "project_id",
        F.coalesce(nan_to_null("bead_support"), F.lit(0.0)).alias("usd"),
    )
    totals = won.groupBy(*keys).agg(F.count(F.lit(1)).alias("projects"), F.sum("usd").alias("support_usd"))
    states = totals.groupBy("state_usps").agg(F.sum("support_usd").alias("state_usd"))
    funded = locations.select("project_id", "location_id").join(won.select(*keys, "project_id"), ["project_id"])
    own = filed.where("served").select("company", "location_id", F.lit(True).alias("own")).distinct()
    funded = (
        funded.select(*keys, "location_id")
        .distinct()
        .join(own, ["company", "location_id"], "left")
        .groupBy(*keys)
        .agg(F.count("location_id").alias("funded_locations"), F.count("own").alias("self_served_locations"))
    )
    there = filed.groupBy(*keys).agg(F.count("location_id").alias("filed_locations"))
    known = totals.join(states, ["state_usps"]).join(funded, keys, "left").join(there, keys, "left")

    def number(name: str) -> Column:
        return F.coalesce(name, F.lit(0).cast("long")).alias(name)

    return known.select(
        *keys,
        "projects",
        "support_usd",
        (safe_ratio("support_usd", "state_usd") * 100.0).alias("state_support_pct"),
        number("funded_locations"),
        number("filed_locations"),
        F.col("filed_locations").isNull().alias("newcomer"),
        number("self_served_locations"),
    )


def satellite_only_costs(offers: DataFrame, costs: DataFrame) -> DataFrame:
    """Per state: locations that only satellites serve adequately, and what they pay beyond wired prices.

    ``costs`` is the cost comparison.  The satellite price is that of the LEO
    plan, the wired one the lower of fiber and cable; what needs a missing price
    is null.
    """
    def by(*codes: int) -> Column:
        return F.coalesce(F.col("technology").isin(*codes), F.lit(False))

    served = offers.groupBy("state_usps", "location_id").agg(
        F.bool_or(meets_standard() & by(40, 50)).alias("wired"),
        F.bool_or(meets_standard() & by(*SATELLITE_CODES)).alias("satellite"),
        F.bool_or(meets_standard() & ~by(*SATELLITE_CODES)).alias("other"),
    )
    counts = served.groupBy("state_usps").agg(
        F.count("location_id").alias("locations"),
        F.count_if("wired").alias("wired_locations"),
        F.count_if(F.col("satellite") & ~F.col("other")).alias("satellite_only_locations"),
    )
    label, price = F.col("technology_label"), F.col("monthly_price_usd")
    prices = costs.groupBy("state_usps").agg(
        F.min(F.when(label == "LEO Satellite", price)).alias("satellite_monthly_usd"),
        F.min(F.when(label.isin("Fiber", "Cable"), price)).alias("wired_monthly_usd"),
    )
    extra = F.col("satellite_monthly_usd") - F.col("wired_monthly_usd")
    return counts.join(prices, ["state_usps"], "left").select(
        *counts.columns,
        "satellite_monthly_usd",
        "wired_monthly_usd",
        extra.alias("extra_monthly_usd"),
        (extra * 12 * F.col("satellite_only_locations")).alias("extra_yearly_usd"),
    )
