"""The nearest site on the globe for every point, however far away.

Sites are gathered into a pyramid of latitude-longitude cells, each with the
box that its sites fill in space.  Every point walks down the pyramid: at each
depth it keeps the cells that can still hold its nearest site, which are those
whose box begins no farther than the end of the closest one.  A few cells are
left at the bottom, and only their sites are measured.  Distances through the
globe order sites as distances along its surface do, and know no date line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bandscope.sinks.tables import publish, scratch_path

EARTH_RADIUS_KM = 6371.0
#: Halvings of latitude and longitude at each step of the walk; the last gives cells about 1 km wide.
DEPTHS = (3, 5, 7, 9, 11, 13, 15)
#: Down to this depth there are at most 4^9 cells, few enough to broadcast.
BROADCAST_DEPTH = 9
#: Room for rounding when squared distances on the unit sphere are compared.
SLACK = 1e-14
AXES = ("x", "y", "z")


def _in_space(lat: str, lon: str) -> list[Column]:
    """Position on the unit sphere."""
    up, along = F.radians(lat), F.radians(lon)
    return [(F.cos(up) * F.cos(along)).alias("x"), (F.cos(up) * F.sin(along)).alias("y"), F.sin(up).alias("z")]


def _cell(lat: str, lon: str, depth: int) -> Column:
    """Number of the cell at ``depth``; depth 0 is the whole globe."""
    side = 2**depth

    def step(degrees: Column, span: float) -> Column:
        # Halving the finest step keeps every cell inside its parent.
        finest = 2 ** DEPTHS[-1]
        at = F.floor(degrees / span * finest)
        return F.shiftright(F.greatest(F.lit(0), F.least(F.lit(finest - 1), at)).cast("long"), DEPTHS[-1] - depth)

    return step(F.col(lat) + 90.0, 180.0) * side + step(F.col(lon) + 180.0, 360.0)


def _pyramid(sites: DataFrame) -> DataFrame:
    """Cells of every depth that hold a site, with their parent and the box of their sites."""
    levels = F.array(
        *(
            F.struct(
                F.lit(depth).alias("depth"),
                _cell("latitude", "longitude", above).alias("parent"),
                _cell("latitude", "longitude", depth).alias("cell"),
            )
            for above, depth in zip((0, *DEPTHS), DEPTHS)
        )
    )
    box = [end(axis).alias(f"{axis}_{name}") for axis in AXES for end, name in ((F.min, "low"), (F.max, "high"))]
    return sites.select(*AXES, F.inline(levels)).groupBy("depth", "parent", "cell").agg(*box)


def _total(each) -> Column:
    first, second, third = (each(axis) for axis in AXES)
    return first * first + second * second + third * third


def _near(axis: str) -> Column:
    return F.greatest(F.col(f"{axis}_low") - F.col(axis), F.col(axis) - F.col(f"{axis}_high"), F.lit(0.0))


def _far(axis: str) -> Column:
    return F.greatest(F.abs(F.col(axis) - F.col(f"{axis}_low")), F.abs(F.col(axis) - F.col(f"{axis}_high")))


def great_circle_km(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Distance along the surface of the globe."""

    def half_sine(a: str, b: str) -> Column:
        return F.pow(F.sin((F.radians(b) - F.radians(a)) / 2), F.lit(2))

    chord = half_sine(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half_sine(lon1, lon2)
    return F.asin(F.least(F.lit(1.0), F.sqrt(chord))) * (2 * EARTH_RADIUS_KM)


def nearest_site(points: DataFrame, sites: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``points`` with ``distance_km`` and the ``columns`` of their nearest site.

    Both frames have ``latitude`` and ``longitude`` in degrees.  Equally distant
    sites are told apart by ``columns``, in order, lowest first.  Points that
    share a position are searched once, and so are sites.  Sites without a
    position are left out; without any site, or for a point without a position,
    the new columns are null.
    """
    spark = points.sparkSession
    at = ["latitude", "longitude"]
    placed = ~F.isnan("latitude") & ~F.isnan("longitude")
    found = sites.where(placed).groupBy(*at).agg(F.min(F.struct(*columns)).alias("site")).select("*", *_in_space(*at))
    found = publish(found, scratch_path(spark, "sites"))
    pyramid = publish(_pyramid(found), scratch_path(spark, "site-cells"))

    held = points.where(placed).select(*at).distinct().select(*at, *_in_space(*at), F.lit(0).cast("long").alias("parent"))
    reach = F.min("far").over(Window.partitionBy(*at))
    for depth in DEPTHS:
        cells = pyramid.where(F.col("depth") == depth)
        held = (
            held.join(F.broadcast(cells) if depth <= BROADCAST_DEPTH else cells, ["parent"])
            .select(*at, *AXES, F.col("cell").alias("parent"), _total(_near).alias("near"), _total(_far).alias("far"))
            .withColumn("reach", reach)
            .where(F.col("near") <= F.col("reach") + SLACK)
            .drop("near", "far", "reach")
        )

    leaves = found.select(
        _cell(*at, DEPTHS[-1]).alias("parent"), F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"), "site"
    )
    measured = held.join(leaves, ["parent"]).select(*at, great_circle_km(*at, "_lat", "_lon").alias("distance_km"), "site")
    best = measured.groupBy(*at).agg(F.min(F.struct("distance_km", "site")).alias("_best"))
    return points.join(best, at, "left").select(
        *(points[c] for c in points.columns),
        F.col("_best.distance_km").alias("distance_km"),
        *(F.col(f"_best.site.{c}").alias(c) for c in columns),
    )
