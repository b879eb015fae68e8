"""Point-in-polygon join: hand-made edge cases and a brute-force check on real tiles."""

from __future__ import annotations

from fractions import Fraction

import pytest

from bandscope.operators.spatial import points_in_regions
from bandscope.sources.tables import read_table
from tests.conftest import data_dir

REGIONS = "stusps string, geometry array<array<array<struct<x:double,y:double>>>>"


def ring(*pts):
    return [{"x": float(x), "y": float(y)} for x, y in pts]


def square(x0, y0, x1, y1):
    return ring((x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0))


def regions(spark):
    # AA: a 10x10 square with a 2x2 hole in the middle, plus a second part to the right.
    # BB: a diamond that shares no edge with AA.
    aa = [[square(0, 0, 10, 10), square(4, 4, 6, 6)], [square(20, 0, 22, 2)]]
    bb = [[ring((40, 5), (45, 0), (50, 5), (45, 10), (40, 5))]]
    return spark.createDataFrame([("AA", aa), ("BB", bb)], REGIONS)


CASES = [
    ("inside", 1.0, 1.0, "AA"),
    ("outside", -1.0, 5.0, None),
    ("in the hole", 5.0, 5.0, None),
    ("on an outer edge", 0.0, 5.0, None),
    ("on the far edge", 10.0, 3.0, None),
    ("on a vertex", 10.0, 10.0, None),
    ("on a hole edge", 4.0, 5.0, None),
    ("on a hole vertex", 6.0, 6.0, None),
    ("just inside the hole edge", 3.999, 5.0, "AA"),
    ("in the second part", 21.0, 1.0, "AA"),
    ("between the parts", 15.0, 1.0, None),
    ("inside the diamond", 45.0, 5.0, "BB"),
    ("on a diamond edge", 42.5, 2.5, None),
    ("level with diamond vertices", 41.0, 5.0, "BB"),
    ("diamond apex", 45.0, 10.0, None),
]


@pytest.mark.parametrize("band", [0.25, 1.0, 7.5])
def test_edge_cases(spark, band):
    pts = spark.createDataFrame([(n, x, y) for n, x, y, _ in CASES], "name string, tile_x double, tile_y double")
    got = {r["name"]: r["state_usps"] for r in points_in_regions(pts, regions(spark), band=band).collect()}
    expected = {n: s for n, _, _, s in CASES if s}
    assert got == expected


def test_shuffle_join_when_index_is_large(spark):
    pts = spark.createDataFrame([(n, x, y) for n, x, y, _ in CASES], "name string, tile_x double, tile_y double")
    got = {r["name"]: r["state_usps"] for r in points_in_regions(pts, regions(spark), broadcast_max_edges=0).collect()}
    assert got == {n: s for n, _, _, s in CASES if s}


def _winding_inside(px, py, rings):
    """Exact test: inside the first ring, outside the others, on no edge (nonzero winding)."""

    def on_segment(a, b):
        cross = (b[0] - a[0]) * (py - a[1]) - (b[1] - a[1]) * (px - a[0])
        return cross == 0 and min(a[0], b[0]) <= px <= max(a[0], b[0]) and min(a[1], b[1]) <= py <= max(a[1], b[1])

    def winding(pts):
        w = 0
        for a, b in zip(pts, pts[1:] + pts[:1]):
            cross = (b[0] - a[0]) * (py - a[1]) - (b[1] - a[1]) * (px - a[0])
            if a[1] <= py < b[1] and cross > 0:
                w += 1
            elif b[1] <= py < a[1] and cross < 0:
                w -= 1
        return w

    for pts in rings:
        if any(on_segment(a, b) for a, b in zip(pts, pts[1:] + pts[:1])):
            return False
    if winding(rings[0]) == 0:
        return False
    return all(winding(h) == 0 for h in rings[1:])


def test_matches_exact_brute_force_on_sf001_tiles(spark):
    base = data_dir("sf0.01")
    tiles = read_table(spark, base, "tiles").select("quadkey", "type", "year", "quarter", "tile_x", "tile_y")
    bounds = read_table(spark, base, "boundaries")
    got = sorted(tuple(r) for r in points_in_regions(tiles, bounds).collect())

    parts = []
    for r in bounds.collect():
        for part in r["geometry"]:
            rings = [[(Fraction(p["x"]), Fraction(p["y"])) for p in ring] for ring in part]
            xs = [p[0] for p in rings[0]]
            ys = [p[1] for p in rings[0]]
            parts.append((r["stusps"], rings, min(xs), max(xs), min(ys), max(ys)))
    expected = []
    for t in tiles.collect():
        px, py = Fraction(t["tile_x"]), Fraction(t["tile_y"])
        for state, rings, x0, x1, y0, y1 in parts:
            if x0 <= px <= x1 and y0 <= py <= y1 and _winding_inside(px, py, rings):
                expected.append((*tuple(t), state))
    assert got == sorted(expected)


def _star(cx, cy, radii):
    """A star-shaped ring around (cx, cy) with dyadic vertices, closed."""
    import math

    n = len(radii)
    pts = []
    for i, r in enumerate(radii):
        a = 2 * math.pi * i / n
        pts.append((round((cx + r * math.cos(a)) * 64) / 64, round((cy + r * math.sin(a)) * 64) / 64))
    return pts + [pts[0]]


def _exact(points):
    return [(Fraction(x), Fraction(y)) for x, y in points]


def test_random_shapes_match_exact_brute_force(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    @settings(max_examples=6, deadline=None)
    @given(
        st.lists(st.floats(2.0, 6.0), min_size=3, max_size=9),
        st.lists(st.tuples(st.integers(-40, 40), st.integers(-40, 40)), min_size=5, max_size=40),
        st.sampled_from([0.125, 0.5, 3.0]),
    )
    def check(radii, grid_points, band):
        outer = _star(0.0, 0.0, radii)
        hole = _star(0.25, 0.0, [1.0, 0.75, 1.0, 0.5])
        second = _star(20.0, 5.0, radii[::-1])
        geometry = [[ring(*outer), ring(*hole)], [ring(*second)]]
        shapes = spark.createDataFrame([("RR", geometry)], REGIONS)
        # Grid points plus every vertex and every edge midpoint of the shapes.
        pts = [(x / 8.0, y / 8.0) for x, y in grid_points]
        for r in (outer, hole, second):
            pts += r[:-1]
            pts += [((a[0] + b[0]) / 2, (a[1] + b[1]) / 2) for a, b in zip(r, r[1:])]
        rows = [(i, float(x), float(y)) for i, (x, y) in enumerate(pts)]
        df = spark.createDataFrame(rows, "id long, tile_x double, tile_y double")
        got = sorted(r["id"] for r in points_in_regions(df, shapes, band=band).collect())
        parts = [[_exact(outer), _exact(hole)], [_exact(second)]]
        expected = sorted(
            i for i, x, y in rows if any(_winding_inside(Fraction(x), Fraction(y), part) for part in parts)
        )
        assert got == expected

    check()


def test_outline_detail_matters_only_near_the_outline(spark):
    """An outline of many short edges has the same inside cells, whose points meet no edge."""
    from bandscope.operators.spatial import region_index

    def inside_cells(steps):
        along = [i * 8 / steps for i in range(steps)]
        outline = [*((x, 0) for x in along), *((8, y) for y in along), *((8 - x, 8) for x in along), *((0, 8 - y) for y in along), (0, 0)]
        index = region_index(spark.createDataFrame([("AA", [[ring(*outline)]])], REGIONS), 1.0)
        return {(r._band, cell) for r in index.collect() for cell in r._inside}

    assert inside_cells(1) == inside_cells(64) == {(y, x) for y in range(1, 8) for x in range(1, 7)}
