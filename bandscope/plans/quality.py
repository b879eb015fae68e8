"""Data checks over the inputs and the published tables, and one report over all of them."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandscope.functions.codes import (
    INSTITUTION_TYPE_LABELS,
    NETWORK_TYPES,
    REASON_LABELS,
    STATES_AND_DC,
    TECHNOLOGY_LABELS,
)
from bandscope.operators import market as market_ops
from bandscope.operators import quality as ops
from bandscope.operators.market import GSO, LEO
from bandscope.plans.income import income
from bandscope.plans.market import availability_summary, cost_comparison
from bandscope.plans.site import state_map_job, state_map_path
from bandscope.plans.speed import latest_speed
from bandscope.sinks.tables import published_run, read_published
from bandscope.sources.tables import INPUT_SCHEMAS, read_table, table_path


class CheckInputs:
    """Published tables the checks read, each computed at most once.

    With ``materialize`` (the default) each table is checkpointed (written
    to the session's checkpoint folder) when first used.  The tables are
    small, but checks read them several times with different filters, which
    Catalyst pushes below their aggregations; materializing keeps the raw
    inputs to one scan per table.
    """

    def __init__(self, spark: SparkSession, base_dir: str, out_dir: str | None = None, materialize: bool = True):
        self.spark = spark
        self.base_dir = base_dir
        self.out_dir = out_dir
        self.materialize = materialize
        self._tables: dict[str, DataFrame] = {}

    def _get(self, name: str, build) -> DataFrame:
        if name not in self._tables:
            df = build()
            self._tables[name] = df.checkpoint(eager=True) if self.materialize else df
        return self._tables[name]

    def summary(self) -> DataFrame:
        return self._get("summary", lambda: availability_summary(self.spark, self.base_dir))

    def costs(self) -> DataFrame:
        return self._get("costs", lambda: cost_comparison(self.spark, self.base_dir, self.summary()))

    def income(self) -> DataFrame:
        return self._get("income", lambda: income(self.spark, self.base_dir))

    def speed(self) -> DataFrame:
        return self._get("speed", lambda: latest_speed(self.spark, self.base_dir))

    def prefetch(self) -> None:
        """Materialize every table, running the independent ones as concurrent Spark jobs."""
        with ThreadPoolExecutor(max_workers=3) as pool:
            list(pool.map(lambda build: build(), [self.summary, self.income, self.speed]))
        self.costs()


def check_required_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per required (table, column): whether the stored table has that column.

    Only file footers are read; a missing table reports every column absent.
    """
    def stored_columns(table: str) -> set[str]:
        try:
            return set(spark.read.parquet(table_path(base_dir, table)).columns)
        except AnalysisException:
            return set()

    # Footer reads of different tables are independent; run them concurrently.
    with ThreadPoolExecutor(max_workers=8) as pool:
        present = dict(zip(INPUT_SCHEMAS, pool.map(stored_columns, INPUT_SCHEMAS)))
    rows = [
        (table, field.name, field.name in present[table])
        for table, schema in INPUT_SCHEMAS.items()
        for field in schema.fields
    ]
    return spark.createDataFrame(rows, "table_name string, column_name string, present boolean")


def check_domain_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw values outside their allowed sets, with how many rows hold each."""
    codes = list(TECHNOLOGY_LABELS)
    domains = {
        "offers": {"state_usps": STATES_AND_DC, "technology": codes},
        "locations": {"technology": codes},
        "tiles": {"type": NETWORK_TYPES},
        "unfunded": {"reason": list(REASON_LABELS)},
        "institutions": {"type": list(INSTITUTION_TYPE_LABELS)},
    }
    parts = [ops.out_of_domain(read_table(spark, base_dir, t), t, columns) for t, columns in domains.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_state_coverage(spark: SparkSession, base_dir: str, inputs: CheckInputs | None = None) -> DataFrame:
    """States missing from the availability summary or from either network's latest speeds."""
    inputs = inputs or CheckInputs(spark, base_dir)
    expected = spark.createDataFrame([(s,) for s in STATES_AND_DC], "state_usps string")
    speed = inputs.speed()
    checks = {
        "availability": inputs.summary(),
        "speed_fixed": speed.where(F.col("network_type") == "fixed"),
        "speed_mobile": speed.where(F.col("network_type") == "mobile"),
    }
    parts = [
        ops.missing_keys(expected, present, ["state_usps"]).select(F.lit(name).alias("check_name"), "state_usps")
        for name, present in checks.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


UNIQUE_KEYS = {
    "projects": ["project_id"],
    "institutions": ["cai_id"],
    "top_providers": ["state_usps", "technology"],
    "provider_prices": ["provider", "technology"],
    "locations": ["project_id", "location_id"],
    "offers": ["location_id", "provider_id", "technology"],
}


def check_unique_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key values on more than one row in tables expected to hold one row per key."""
    parts = [ops.repeated_keys(read_table(spark, base_dir, t), t, key) for t, key in UNIQUE_KEYS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_satellite_rows(spark: SparkSession, base_dir: str, inputs: CheckInputs | None = None) -> DataFrame:
    """States whose availability summary lacks a GSO or LEO satellite row."""
    summary = (inputs or CheckInputs(spark, base_dir)).summary()
    return ops.required_members(summary, "state_usps", "technology_label", [GSO, LEO], "missing_label")


def check_value_ranges(spark: SparkSession, base_dir: str, inputs: CheckInputs | None = None) -> DataFrame:
    """Published figures outside plausible bounds; rules are named by the column they check."""
    inputs = inputs or CheckInputs(spark, base_dir)
    costs = inputs.costs()
    summary = inputs.summary()
    keyed = [F.col("state_usps"), F.col("technology_label")]
    no_label = [F.col("state_usps"), F.lit(None).cast("string").alias("technology_label")]
    parts = [
        ops.outside_range(costs, "monthly_price_usd", "monthly_price_usd", lo=10, hi=200, keys=keyed),
        ops.outside_range(costs, "cost_per_fcc_median_mbps_usd", "cost_per_fcc_median_mbps_usd", above=0, keys=keyed),
        ops.outside_range(inputs.income(), "median_household_income_usd", "median_household_income_usd", lo=30000, hi=200000, keys=no_label),
        ops.outside_range(summary, "locations_served", "locations_served", lo=1, skip_nulls=False, keys=keyed),
        ops.outside_range(summary, "median_max_down_mbps", "median_max_down_mbps", lo=0, skip_nulls=False, keys=keyed),
        ops.outside_range(summary, "median_max_up_mbps", "median_max_up_mbps", lo=0, skip_nulls=False, keys=keyed),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_constant_benchmark(spark: SparkSession, base_dir: str, inputs: CheckInputs | None = None) -> DataFrame:
    """The LEO unit cost is one value everywhere, and incomes come from one year."""
    inputs = inputs or CheckInputs(spark, base_dir)
    leo = inputs.costs().where(F.col("technology_label") == LEO)
    return ops.distinct_count_check(leo, "leo_cost", "cost_per_fcc_median_mbps_usd").unionByName(
        ops.distinct_count_check(inputs.income(), "income_year", "year")
    )


def check_price_references(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top providers without a price record, and blank prices without a note."""
    top = read_table(spark, base_dir, "top_providers").select("provider", "technology").distinct()
    prices = read_table(spark, base_dir, "provider_prices")
    no_row = ops.missing_keys(top, prices, ["provider", "technology"]).select(
        F.lit("no_price_row").alias("check_name"), "provider", "technology"
    )
    blank = (
        prices.where(F.col("monthly_price_usd").isNull() & F.col("notes").isNull())
        .select(F.lit("blank_price_no_note").alias("check_name"), "provider", "technology")
        .distinct()
    )
    return no_row.unionByName(blank)


def check_map_consistency(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, inputs: CheckInputs | None = None
) -> DataFrame:
    """Published map rows whose cheapest technology differs from a fresh recomputation.

    The map is read as it was published, never rewritten; only where none has
    been published yet, this publishes the first.
    """
    inputs = inputs or CheckInputs(spark, base_dir, out_dir)
    stored = state_map_path(spark, base_dir, out_dir)
    if published_run(spark, stored):
        published = read_published(spark, stored)
    else:
        published = state_map_job(spark, base_dir, out_dir, costs=inputs.costs(), summary=inputs.summary())
    published = published.select("state_usps", F.col("cheapest_technology").alias("map_value"))
    fresh = market_ops.cheapest_technology(inputs.costs()).select(
        "state_usps", F.col("cheapest_technology").alias("recomputed_value")
    )
    joined = published.join(F.broadcast(fresh), ["state_usps"], "left")
    return joined.where(~F.col("map_value").eqNullSafe(F.col("recomputed_value")))


def data_quality_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per check with its violation count.

    The published tables the checks share are computed once and
    checkpointed; the counts themselves run as one Spark job.
    """
    inputs = CheckInputs(spark, base_dir, out_dir, materialize=True)
    inputs.prefetch()
    # Two checks run Spark jobs while being built (footer reads, publishing
    # the map); they are independent, so they are built concurrently.
    with ThreadPoolExecutor(max_workers=2) as pool:
        required = pool.submit(check_required_columns, spark, base_dir)
        map_rows = pool.submit(check_map_consistency, spark, base_dir, out_dir, inputs)
        required_missing = required.result().where(~F.col("present"))
        map_mismatches = map_rows.result()
    violations = {
        "check_required_columns": required_missing,
        "check_domain_values": check_domain_values(spark, base_dir),
        "check_state_coverage": check_state_coverage(spark, base_dir, inputs),
        "check_unique_keys": check_unique_keys(spark, base_dir),
        "check_satellite_rows": check_satellite_rows(spark, base_dir, inputs),
        "check_value_ranges": check_value_ranges(spark, base_dir, inputs),
        "check_price_references": check_price_references(spark, base_dir),
        "check_map_consistency": map_mismatches,
        "check_constant_benchmark": check_constant_benchmark(spark, base_dir, inputs).where(~F.col("passed")),
    }
    parts = [
        df.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(name).alias("check_name"), "violations")
        for name, df in violations.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("check_name", "violations", (F.col("violations") == 0).alias("passed"))
