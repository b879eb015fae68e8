"""Unfunded-location operators: why locations were left out of funding.

One scan of the unfunded table is pre-aggregated per (state, reason), which
is bounded by states times reason codes; every published view is derived
from that small table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bandscope.functions.codes import (
    REASON_GROUPS,
    REASON_LABELS,
    UNRECOGNIZED_REASON,
    UNRECOGNIZED_REASON_GROUP,
)
from bandscope.functions.exprs import lookup, round_half_even, safe_ratio


def reason_label(reason: Column | str) -> Column:
    return lookup(reason, REASON_LABELS, UNRECOGNIZED_REASON)


def reason_group(reason: Column | str) -> Column:
    mapping = {code: group for group, codes in REASON_GROUPS.items() for code in codes}
    return lookup(reason, mapping, UNRECOGNIZED_REASON_GROUP)


def exclusion_counts(unfunded: DataFrame) -> DataFrame:
    """Per (state, reason): ids, rows, and the sum and count of the 0/1 classification."""
    return unfunded.groupBy("state", "reason").agg(
        F.count("location_id").alias("ids"),
        F.count(F.lit(1)).alias("rows"),
        F.sum("classification").alias("underserved"),
        F.count("classification").alias("classified"),
    )


def exclusions_by_state(counts: DataFrame) -> DataFrame:
    """Per (state, reason), null states left out: id count and underserved share (3 places)."""
    return counts.where(F.col("state").isNotNull()).select(
        F.col("state").alias("state_usps"),
        "reason",
        reason_label("reason").alias("reason_label"),
        F.col("ids").alias("location_count"),
        round_half_even(safe_ratio("underserved", "classified"), 3).alias("underserved_share"),
    )


def exclusions_overall(counts: DataFrame) -> DataFrame:
    """Per reason over all rows: id count and its % of all input rows (1 place)."""
    per_reason = counts.groupBy("reason").agg(F.sum("ids").alias("ids"), F.sum("rows").alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return per_reason.select(
        "reason",
        reason_label("reason").alias("reason_label"),
        F.col("ids").alias("location_count"),
        round_half_even(safe_ratio("ids", total) * 100.0, 1).alias("pct_of_total"),
    )


def reason_groups(counts: DataFrame) -> DataFrame:
    """Per reason group: id count, % of all rows (2 places) and distinct states touched."""
    grouped = counts.withColumn("reason_group", reason_group("reason")).groupBy("reason_group").agg(
        F.sum("ids").alias("location_count"),
        F.sum("rows").alias("_rows"),
        F.count_distinct("state").alias("states"),
    )
    total = F.sum("_rows").over(Window.partitionBy())
    return grouped.select(
        "reason_group",
        "location_count",
        round_half_even(safe_ratio("location_count", total) * 100.0, 2).alias("pct_of_total"),
        "states",
    )
