"""Export payloads: GeoJSON features and compact report rows.

Exports are written by every task in parallel as JSON lines; no payload is
assembled on the driver or in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def geojson_geometry(geometry: str = "geometry") -> Column:
    """A MultiPolygon geometry object from parts -> rings -> points."""
    coords = F.transform(
        F.col(geometry),
        lambda part: F.transform(part, lambda ring: F.transform(ring, lambda p: F.array(p["x"], p["y"]))),
    )
    return F.struct(F.lit("MultiPolygon").alias("type"), coords.alias("coordinates"))


def export_geojson(df: DataFrame, path: str, properties: Sequence[str], geometry: str = "geometry") -> None:
    """Write one GeoJSON feature per row (one per line), null properties kept."""
    feature = F.struct(
        F.lit("Feature").alias("type"),
        geojson_geometry(geometry).alias("geometry"),
        F.struct(*properties).alias("properties"),
    )
    df.select(F.to_json(feature, {"ignoreNullFields": "false"}).alias("value")).write.mode("overwrite").text(path)


def export_report_rows(df: DataFrame, path: str) -> None:
    """Write report rows as JSON lines, null fields kept."""
    df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("value")).write.mode(
        "overwrite"
    ).text(path)


def export_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the table as CSV files with a header (flat columns only)."""
    df.write.mode("overwrite").option("header", True).option("escape", '"').csv(path)
