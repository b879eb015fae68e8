"""Where single figures stand within a large group: the share of its rows below them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def share_below(values: DataFrame, marks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``marks`` with ``below_pct``: the percentage of their group's rows strictly below ``value``.

    Both frames have ``keys`` and ``value`` (a double).  Rows without a value are
    left out on both sides, and marks of a group without rows get null.  Equal
    values are counted first, then running totals are taken within each whole
    number and over the whole numbers, so a large group is spread over tasks.
    """
    extra = [c for c in marks.columns if c not in (*keys, "value")]
    counted = values.where(F.col("value").isNotNull()).groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("n"))
    entries = (
        marks.where(F.col("value").isNotNull())
        .select(*keys, "value", F.lit(0).cast("long").alias("n"), F.struct(F.lit(True), *extra).alias("mark"))
        .unionByName(counted, allowMissingColumns=True)
        .withColumn("range", F.floor("value"))
    )
    is_mark = F.col("mark").isNotNull()
    # Marks come before the rows with their value, which are not below them.
    inside = Window.partitionBy(*keys, "range").orderBy("value", is_mark.desc()).rowsBetween(Window.unboundedPreceding, 0)
    group = Window.partitionBy(*keys)
    ranges = (
        entries.groupBy(*keys, "range")
        .agg(F.sum("n").alias("n"))
        .select(
            *keys,
            "range",
            (F.sum("n").over(group.orderBy("range")) - F.col("n")).alias("before"),
            F.sum("n").over(group).alias("all"),
        )
    )
    return (
        entries.withColumn("inside", F.sum("n").over(inside))
        .where(is_mark)
        .join(ranges, [*keys, "range"])
        .select(
            *keys,
            "value",
            *(F.col(f"mark.{c}").alias(c) for c in extra),
            F.try_divide((F.col("before") + F.col("inside")) * 100.0, F.col("all")).alias("below_pct"),
        )
    )
