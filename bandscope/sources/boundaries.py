"""Region shapes: allow or deny lists, and shape statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandscope.functions.codes import STATES_AND_DC


def allowed_regions(
    boundaries: DataFrame,
    allow: Sequence[str] | None = STATES_AND_DC,
    deny: Sequence[str] | None = None,
) -> DataFrame:
    """Regions in ``allow`` (when given) and not in ``deny`` (when given)."""
    out = boundaries
    if allow is not None:
        out = out.where(F.col("stusps").isin(list(allow)))
    if deny is not None:
        out = out.where(~F.col("stusps").isin(list(deny)))
    return out


def shapes(boundaries: DataFrame) -> DataFrame:
    """One row per region: its shape as parts, with part and ring counts."""
    return boundaries.select(
        F.col("stusps").alias("state_usps"),
        "name",
        "geometry",
        F.size("geometry").cast("int").alias("parts"),
        F.aggregate("geometry", F.lit(0), lambda acc, part: acc + F.size(part)).cast("int").alias("rings"),
    )


_RING = "array<array<double>>"


def _as_points(ring):
    return F.transform(ring, lambda p: F.struct(p[0].alias("x"), p[1].alias("y")))


def read_geojson_regions(spark: SparkSession, path: str, code: str = "STUSPS", name: str = "NAME") -> DataFrame:
    """Region shapes from GeoJSON feature lines (one feature per line).

    Returns ``stusps, name, geometry_type, geometry`` like the Parquet shapes
    table: a Polygon becomes a one-part MultiPolygon, and coordinates become
    parts -> rings -> points.  Property names default to the census ones and
    fall back to the lower-case column names.
    """
    lines = spark.read.text(path).where(F.length(F.trim("value")) > 0)
    kind = F.get_json_object("value", "$.geometry.type")
    coords = F.get_json_object("value", "$.geometry.coordinates")
    polygon = F.from_json(coords, f"array<{_RING}>")
    multi = F.from_json(coords, f"array<array<{_RING}>>")
    parts = F.when(kind == "Polygon", F.array(polygon)).otherwise(multi)

    def prop(key: str, fallback: str):
        return F.coalesce(
            F.get_json_object("value", f"$.properties.{key}"), F.get_json_object("value", f"$.properties.{fallback}")
        )

    return lines.select(
        prop(code, "state_usps").alias("stusps"),
        prop(name, "name").alias("name"),
        kind.alias("geometry_type"),
        F.transform(parts, lambda part: F.transform(part, _as_points)).alias("geometry"),
    )
