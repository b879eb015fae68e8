"""Community anchor institution operators: clean points, summarise, grid density."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bandscope.functions.codes import INSTITUTION_TYPE_LABELS, UNMAPPED_TERRITORIES
from bandscope.functions.exprs import lookup, round_half_even


def usable(lat: str = "latitude", lon: str = "longitude", kind: str = "type") -> Column:
    """Has both coordinates and a type, and is not the exact (0, 0) placeholder."""
    return (
        F.col(lat).isNotNull()
        & F.col(lon).isNotNull()
        & F.col(kind).isNotNull()
        & ~((F.col(lat) == 0) & (F.col(lon) == 0))
    )


def mappable(territories: Sequence[str] = UNMAPPED_TERRITORIES) -> Column:
    return usable() & ~F.col("state").isin(list(territories))


def map_points(institutions: DataFrame, territories: Sequence[str] = UNMAPPED_TERRITORIES) -> DataFrame:
    """Mappable institutions with coordinates rounded to 4 places."""
    return institutions.where(mappable(territories)).select(
        "cai_id",
        round_half_even("latitude", 4).alias("latitude"),
        round_half_even("longitude", 4).alias("longitude"),
        "type",
        "state",
    )


def point_summary(institutions: DataFrame, territories: Sequence[str] = UNMAPPED_TERRITORIES) -> DataFrame:
    """Long-form summary rows (metric, item, value) from one scan.

    Rows are counted per state, type and usability; each count then adds to
    every metric it belongs to.  Totals are there even when nothing counts.
    """
    counts = institutions.groupBy("state", "type", usable().alias("ok")).agg(F.count(F.lit(1)).alias("n"))
    ok, territory = F.col("ok"), F.col("state").isin(list(territories))

    def entry(metric: str, counted: Column, item: Column | None = None) -> Column:
        item = F.lit(None) if item is None else item
        return F.when(counted, F.struct(F.lit(metric).alias("metric"), item.cast("string").alias("item")))

    entries = F.array_compact(
        F.array(
            entry("total_usable", ok),
            entry("mapped", ok & ~territory),
            entry("rejected", ~ok),
            entry("type_count", ok, lookup("type", INSTITUTION_TYPE_LABELS, F.col("type"))),
            entry("territory_excluded", ok & territory, F.col("state")),
            entry("state_covered", ok, F.col("state")),
        )
    )
    zeros = institutions.sparkSession.createDataFrame(
        [(m, None, 0) for m in ("total_usable", "mapped", "rejected")], "metric string, item string, n long"
    )
    value = F.when(F.col("metric") == "state_covered", F.lit(1)).otherwise(F.sum("n")).cast("long")
    return (
        counts.select(F.explode(entries).alias("_entry"), "n")
        .select("_entry.metric", "_entry.item", "n")
        .unionByName(zeros)
        .groupBy("metric", "item")
        .agg(value.alias("value"))
    )


def point_density(institutions: DataFrame, cell: float = 0.5, territories: Sequence[str] = UNMAPPED_TERRITORIES) -> DataFrame:
    """Mappable institutions per (lat cell, lon cell, type) on a ``cell``-degree grid."""
    return (
        institutions.where(mappable(territories))
        .select(
            F.floor(F.col("latitude") / cell).cast("int").alias("lat_cell"),
            F.floor(F.col("longitude") / cell).cast("int").alias("lon_cell"),
            "type",
        )
        .groupBy("lat_cell", "lon_cell", "type")
        .agg(F.count(F.lit(1)).alias("institutions"))
    )


def type_labels(spark) -> DataFrame:
    """The type code labels as a small table (code, label)."""
    return spark.createDataFrame(list(INSTITUTION_TYPE_LABELS.items()), "code string, label string")
