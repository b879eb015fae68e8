"""Top-1 per group and spread summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each ``keys`` group under ``order``.

    The order must end in columns that make it total (a tie-break), so the
    pick does not depend on partitioning.  ``row_number() == 1`` lets Spark
    plan a partial group limit before the shuffle, so a hot key sends one
    row per map task, not all of its rows.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def spread_summary(
    df: DataFrame,
    value: str,
    label: str,
    group: Sequence[str] = (),
    *,
    names: tuple[str, str, str, str, str, str] = ("states", "min_value", "min_state", "max_value", "max_state", "spread"),
) -> DataFrame:
    """Count, extremes with their labels, and max / min of ``value`` per ``group``.

    Ties at either extreme go to the alphabetically first ``label``; the
    spread is null when the minimum is 0.  Rows with a null value are
    skipped.  With no ``group`` the result is one row even for empty input.
    """
    v = F.col(value).cast("double")
    rows = df.where(v.isNotNull())
    lo = F.min(F.struct(v.alias("v"), F.col(label).alias("k")))
    hi = F.min(F.struct((-v).alias("v"), F.col(label).alias("k")))
    aggs = [
        F.count(v).alias(names[0]),
        lo.alias("_lo"),
        hi.alias("_hi"),
    ]
    out = rows.groupBy(*group).agg(*aggs) if group else rows.agg(*aggs)
    return out.select(
        *group,
        names[0],
        F.col("_lo.v").alias(names[1]),
        F.col("_lo.k").alias(names[2]),
        (-F.col("_hi.v")).alias(names[3]),
        F.col("_hi.k").alias(names[4]),
        F.try_divide(-F.col("_hi.v"), F.col("_lo.v")).alias(names[5]),
    )


def result_profile(
    df: DataFrame,
    category: str,
    *,
    state: str = "state_usps",
    value: str | None = None,
    flag: str | None = None,
    names: dict[str, str] | None = None,
) -> DataFrame:
    """Rows per ``category`` value plus one grand-total row, from one rollup pass.

    Columns: the category (null on the total row), ``is_total``, ``rows``,
    distinct non-null ``state`` values, and optionally the count of rows where
    ``flag`` is true and the exact median of ``value`` (nulls ignored).
    ``names`` renames the output columns.
    """
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(state).alias("states"),
    ]
    if flag is not None:
        aggs.append(F.count_if(F.col(flag)).alias("flagged"))
    if value is not None:
        aggs.append(F.median(value).alias("median_value"))
    out = df.rollup(category).agg(*aggs, F.grouping(category).alias("_g"))
    out = out.select(F.col(category), (F.col("_g") == 1).alias("is_total"), *[a for a in out.columns if a not in (category, "_g")])
    for old, new in (names or {}).items():
        out = out.withColumnRenamed(old, new)
    return out
