"""Measured-speed operators: quarter selection, per-region medians, trend and pivot."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bandscope.functions.exprs import pct_change, round_half_even, safe_ratio
from bandscope.operators.median import middle_values
from bandscope.operators.subsidy import fail_when

SPEED_COLUMNS = [
    "state_usps",
    "network_type",
    "year",
    "quarter",
    "tiles",
    "total_tests",
    "median_down_mbps",
    "median_up_mbps",
    "median_latency_ms",
]

TREND_COLUMNS = SPEED_COLUMNS + ["prev_median_down_mbps", "down_mbps_qoq_change_pct"]


def quarter_index(year: Column | str = "year", quarter: Column | str = "quarter") -> Column:
    """Quarters since year 0: ``year * 4 + quarter - 1``."""
    year = F.col(year) if isinstance(year, str) else year
    quarter = F.col(quarter) if isinstance(quarter, str) else quarter
    return year * 4 + quarter - 1


def latest_quarters(tiles: DataFrame, as_of_year: int, as_of_quarter: int, lookback: int) -> DataFrame:
    """Per network type, the newest (year, quarter) within ``lookback`` quarters up to the as-of quarter.

    A type present in ``tiles`` with no quarter in the window fails the job,
    naming the type.
    """
    hi = as_of_year * 4 + as_of_quarter - 1
    lo = hi - lookback + 1
    idx = quarter_index()
    per_type = tiles.groupBy("type").agg(F.max(F.when(idx.between(lo, hi), idx)).alias("_latest"))
    checked = per_type.where(
        fail_when(
            F.col("_latest").isNull(),
            F.concat(F.lit("no tiles within the look-back window for network type "), F.coalesce(F.col("type"), F.lit("null"))),
        )
    )
    return checked.select(
        "type",
        F.floor(F.col("_latest") / 4).cast("int").alias("year"),
        (F.col("_latest") % 4 + 1).cast("int").alias("quarter"),
    )


def select_quarters(wanted: Sequence[tuple[str, int, int]], type_col: str = "type") -> Column:
    """Predicate keeping the given (type, year, quarter) combinations (pushed to the scan)."""
    cond = F.lit(False)
    for t, yr, q in wanted:
        cond = cond | ((F.col(type_col) == t) & (F.col("year") == yr) & (F.col("quarter") == q))
    return cond


def speed_summary(matched: DataFrame, keys: Sequence[str] = ("state_usps", "network_type", "year", "quarter")) -> DataFrame:
    """Per (state, network type, year, quarter), or other ``keys``: tiles, tests and exact medians.

    Medians are not weighted by tests; kbps become Mbps by / 1000.
    """
    scales = {"avg_d_kbps": ("median_down_mbps", 1000.0), "avg_u_kbps": ("median_up_mbps", 1000.0)}
    scales["avg_lat_ms"] = ("median_latency_ms", 1.0)
    middle = middle_values(matched.withColumnRenamed("type", "network_type"), keys, list(scales), "tests")

    def median(column: str, name: str, scale: float) -> Column:
        low, high = F.col(f"{column}_low") / scale, F.col(f"{column}_high") / scale
        return (low + (high - low) * 0.5).alias(name)

    medians = (median(column, *to) for column, to in scales.items())
    return middle.select(*keys, F.col("rows").alias("tiles"), F.col("tests").alias("total_tests"), *medians)


def period_change(summary: DataFrame) -> DataFrame:
    """Previous row's median per (state, network) by year and quarter, and the % change (1 place)."""
    w = Window.partitionBy("state_usps", "network_type").orderBy("year", "quarter")
    prev = F.lag("median_down_mbps").over(w)
    return summary.withColumn("prev_median_down_mbps", prev).withColumn(
        "down_mbps_qoq_change_pct",
        round_half_even(pct_change("median_down_mbps", "prev_median_down_mbps"), 1),
    ).select(*TREND_COLUMNS)


def trend_pivot(trend: DataFrame, periods: Sequence[tuple[int, int]]) -> DataFrame:
    """One row per (state, network) with three periods' medians and both changes.

    Rows where either change is null are dropped.
    """
    (y1, q1), (y2, q2), (y3, q3) = periods

    def at(yr: int, q: int) -> Column:
        return F.max(F.when((F.col("year") == yr) & (F.col("quarter") == q), F.col("median_down_mbps")))

    wide = trend.groupBy("state_usps", "network_type").agg(
        at(y1, q1).alias("q1_median_down_mbps"),
        at(y2, q2).alias("q2_median_down_mbps"),
        at(y3, q3).alias("q3_median_down_mbps"),
    )
    out = wide.select(
        "*",
        round_half_even(pct_change("q2_median_down_mbps", "q1_median_down_mbps"), 1).alias("pct_12"),
        round_half_even(pct_change("q3_median_down_mbps", "q2_median_down_mbps"), 1).alias("pct_23"),
    )
    return out.where(F.col("pct_12").isNotNull() & F.col("pct_23").isNotNull())


def measured_vs_advertised(speed: DataFrame, summary: DataFrame, network: str = "fixed") -> DataFrame:
    """A state's measured median download against each technology's advertised median."""
    measured = speed.where(F.col("network_type") == network).select(
        "state_usps", F.col("median_down_mbps").alias("measured_median_down_mbps")
    )
    advertised = summary.select(
        "state_usps", "technology_label", F.col("median_max_down_mbps").alias("advertised_median_down_mbps")
    )
    return advertised.join(measured, ["state_usps"], "inner").select(
        "state_usps",
        "technology_label",
        "measured_median_down_mbps",
        "advertised_median_down_mbps",
        safe_ratio("measured_median_down_mbps", "advertised_median_down_mbps").alias("ratio"),
    )
