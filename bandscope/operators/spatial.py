"""Point-in-polygon join of speed-test tile centroids to region shapes.

Spark has no spatial index, so one is built from DataFrame operations:

1. Every ring of every part is cut into edges, and each edge is assigned to
   every latitude band ``floor(y / band)`` it touches.
2. Each part is covered with square cells of the band's height.  A cell that an
   edge touches is a border cell; one without edges lies inside or outside as a
   whole, which the edges crossing the middle of its band tell.
3. Points are equi-joined on their cell.  Inside cells are matched at once;
   only points of border cells meet the edges of their band.
4. For those, array functions count the edges a ray to +x crosses (even-odd
   rule, which also handles holes) and test whether the point lies on any edge.
   Points on an edge or vertex match nothing.

So the detail of an outline costs time near the outline alone.  The joins are
broadcast hash joins when the index is small enough (its size is bounded first)
and shuffle joins otherwise, where adaptive execution splits a hot cell.
Everything runs inside the JVM; no Python is evaluated per point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest index, in cells and edge copies, that is broadcast to every task.
BROADCAST_MAX_EDGES = 2_000_000

_EDGES = """
transform(
  sequence(0, size(pts) - 1),
  i -> named_struct(
    'x1', pts[i].x, 'y1', pts[i].y,
    'x2', pts[(i + 1) % size(pts)].x, 'y2', pts[(i + 1) % size(pts)].y))
"""

# (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1): zero when the point is on the
# edge's line; its sign tells on which side of the edge the point lies.
_SIDE = "((e.x2 - e.x1) * (_py - e.y1) - (e.y2 - e.y1) * (_px - e.x1))"

_ON_EDGE = f"""
exists(_edges, e ->
  {_SIDE} = 0
  AND _px BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
  AND _py BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2))
"""

# The ray from the point towards +x crosses an edge that straddles the
# point's y when the point lies to the left of the edge's upward direction.
_CROSSINGS = f"""
size(filter(_edges, e ->
  ((e.y1 > _py) != (e.y2 > _py))
  AND ({_SIDE} > 0) = (e.y2 > e.y1)
  AND {_SIDE} != 0))
"""


def _x_at(y: str) -> str:
    return f"(e.x1 + ({y} - e.y1) / (e.y2 - e.y1) * (e.x2 - e.x1))"


def _cover(band: float) -> dict[str, str]:
    """SQL for the cells of one part's latitude band, from its ``_edges``: ``_border`` and ``_inside``."""
    # The stretch of each edge within its band, a little widened: a border cell too many is only slower.
    margin = band * 1e-6
    clip = "greatest(least(e.y1, e.y2), least(greatest(e.y1, e.y2), {}))"
    low = f"if(e.y1 = e.y2, e.x1, {_x_at(clip.format(f'_band * {band}D - {margin}D'))})"
    high = f"if(e.y1 = e.y2, e.x2, {_x_at(clip.format(f'(_band + 1) * {band}D + {margin}D'))})"
    touched = (
        f"sequence(floor((least({low}, {high}) - {margin}D) / {band}D), floor((greatest({low}, {high}) + {margin}D) / {band}D))"
    )
    # Along the middle of a band, a part lies between its first and second crossing, its third and fourth, and so on.
    middle = f"(_band + 0.5D) * {band}D"
    crossings = f"array_sort(transform(filter(_edges, e -> (e.y1 > {middle}) != (e.y2 > {middle})), e -> {_x_at(middle)}))"
    first, last = f"ceil(xs[i] / {band}D - 0.5D)", f"floor(xs[i + 1] / {band}D - 0.5D)"
    spans = f"if(i % 2 = 0 AND {first} <= {last}, sequence({first}, {last}), array())"
    return {
        "_border": f"array_distinct(flatten(transform(_edges, e -> {touched})))",
        "_inside": f"flatten(flatten(transform(array({crossings}), xs -> transform(xs, (x, i) -> {spans}))))",
    }


def region_index(regions: DataFrame, band: float, region_col: str = "stusps", geometry_col: str = "geometry") -> DataFrame:
    """Edges and cells of every (region, part, latitude band).

    ``_border`` lists the cells that an edge touches and ``_inside`` the other
    cells within the part.
    """
    parts = regions.select(F.col(region_col).alias("_region"), F.posexplode(geometry_col).alias("_part", "_rings"))
    rings = parts.select("_region", "_part", F.explode("_rings").alias("pts")).where(F.size("pts") >= 2)
    edges = rings.select("_region", "_part", F.explode(F.expr(_EDGES)).alias("e"))
    touched = F.sequence(F.floor(F.least("e.y1", "e.y2") / band), F.floor(F.greatest("e.y1", "e.y2") / band))
    return (
        edges.select("_region", "_part", "e", F.explode(touched).alias("_band"))
        .groupBy("_region", "_part", "_band")
        .agg(F.collect_list("e").alias("_edges"))
        .withColumns({name: F.expr(cells) for name, cells in _cover(band).items()})
        .withColumn("_inside", F.array_except("_inside", "_border"))
    )


def index_bound(regions: DataFrame, band: float, geometry_col: str = "geometry") -> int:
    """At most how many edge copies and cells the index has, from the sizes of the shapes alone."""
    bands = f"(r, i) -> floor(abs(r.y - ring[greatest(i - 1, 0)].y) / {band}D) + 2"
    copies = f"aggregate(flatten(transform(part, ring -> transform(ring, {bands}))), 0L, (a, b) -> a + b)"
    spans = [f"(array_max({c}) - array_min({c})) / {band}D + 3" for c in ("part[0].x", "part[0].y")]
    parts = regions.selectExpr(f"explode({geometry_col}) AS part").where("size(part) > 0 AND size(part[0]) > 0")
    return int(parts.selectExpr(f"sum({copies} + ({spans[0]}) * ({spans[1]}))").first()[0] or 0)


def points_in_regions(
    points: DataFrame,
    regions: DataFrame,
    *,
    x: str = "tile_x",
    y: str = "tile_y",
    region_col: str = "stusps",
    out_col: str = "state_usps",
    band: float = 0.125,
    broadcast_max_edges: int = BROADCAST_MAX_EDGES,
) -> DataFrame:
    """Inner spatial join: every point row with each region that strictly contains it.

    Containment is planar: inside a part's outer ring and outside its holes,
    with points on any edge or vertex left out.  Unmatched points are
    dropped.  Output: the point's columns plus ``out_col``.
    """
    index = region_index(regions, band, region_col)
    hint = F.broadcast if index_bound(regions, band) <= broadcast_max_edges else (lambda df: df)
    marked = "transform(_border, c -> struct(c AS _cell, true AS _on_border)), transform(_inside, c -> struct(c AS _cell, false AS _on_border))"
    cells = hint(index.selectExpr("_region", "_part", "_band", f"inline(concat({marked}))"))
    edges = hint(index.selectExpr("_region AS _r", "_part AS _p", "_band AS _b", "_edges"))
    located = points.withColumns({"_px": F.col(x).cast("double"), "_py": F.col(y).cast("double")}).withColumns(
        {"_band": F.floor(F.col("_py") / band), "_cell": F.floor(F.col("_px") / band)}
    )
    found = located.join(cells, ["_band", "_cell"]).join(
        edges, F.expr("_on_border AND _region = _r AND _part = _p AND _band = _b"), "left"
    )
    inside = F.expr(f"NOT _on_border OR ({_CROSSINGS} % 2 = 1 AND NOT {_ON_EDGE})")
    return found.where(inside).select(*[points[c] for c in points.columns], F.col("_region").alias(out_col))
