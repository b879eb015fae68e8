"""Measured-speed jobs: place tiles in state shapes, summarise, trend and compare."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandscope.operators import speed as ops
from bandscope.operators.episodes import slow_areas
from bandscope.operators.spatial import points_in_regions
from bandscope.plans.market import availability_summary
from bandscope.sinks.tables import output_root, publish, scratch_path
from bandscope.sources.boundaries import allowed_regions, read_geojson_regions, shapes
from bandscope.sources.tables import read_table
from bandscope.sources.tiles import TILE_COLUMNS, latest_tile_quarters, scan_tiles

AS_OF = (2026, 3)
LOOKBACK = 6
PIVOT_PERIODS = ((2026, 1), (2026, 2), (2026, 3))


def state_regions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shapes of the 50 states and DC."""
    return allowed_regions(read_table(spark, base_dir, "boundaries"))


def summarise_matched(tiles: DataFrame, regions: DataFrame) -> DataFrame:
    """Speed summary of the tiles in each region; they are matched once and stored, since medians read them twice."""
    matched = points_in_regions(tiles, regions).drop("tile_x", "tile_y")
    return ops.speed_summary(publish(matched, scratch_path(tiles.sparkSession, "matched-tiles")))


def latest_speed(spark: SparkSession, base_dir: str, as_of: tuple[int, int] = AS_OF, lookback: int = LOOKBACK) -> DataFrame:
    """Per-state speed medians for each network type's latest quarter."""
    wanted = latest_tile_quarters(spark, base_dir, as_of, lookback)
    # The quarters were just found in the data, so they need no presence check.
    tiles = scan_tiles(spark, base_dir, wanted, check=False)
    return summarise_matched(tiles, state_regions(spark, base_dir))


def market_tests(spark: SparkSession, base_dir: str, wanted: Sequence[tuple[str, int, int]]) -> DataFrame:
    """Tiles of the ``wanted`` (type, year, quarter) in any state, each once even where shapes overlap."""
    tiles = scan_tiles(spark, base_dir, wanted, ["quadkey", "devices", *TILE_COLUMNS], check=False)
    return points_in_regions(tiles, state_regions(spark, base_dir)).drop("state_usps").distinct()


def quarterly_tiles(spark: SparkSession, base_dir: str, periods: Sequence[tuple[int, int]] | None = None) -> DataFrame:
    """Tiles of every quarter, or of the (year, quarter) ``periods`` only."""
    tiles = read_table(spark, base_dir, "tiles").select(*TILE_COLUMNS)
    if periods is None:
        return tiles
    return tiles.where(reduce(or_, ((F.col("year") == y) & (F.col("quarter") == q) for y, q in periods)))


def trend(spark: SparkSession, base_dir: str, periods: Sequence[tuple[int, int]] | None = None) -> DataFrame:
    """Per (state, network, year, quarter) medians over every quarter, or ``periods`` only, with the change."""
    tiles = quarterly_tiles(spark, base_dir, periods)
    return ops.period_change(summarise_matched(tiles, state_regions(spark, base_dir)))


# ---------------------------------------------------------------- published jobs


def regional_speed_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish per-state speed medians of each network type's latest quarter."""
    return publish(latest_speed(spark, base_dir), f"{output_root(spark, out_dir, base_dir)}/speed_summary")


def speed_trend_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the quarterly trend, partitioned by network type, year and quarter."""
    return publish(
        trend(spark, base_dir),
        f"{output_root(spark, out_dir, base_dir)}/speed_trend",
        partition_by=["network_type", "year", "quarter"],
    )


def slow_area_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the areas below state level with their quarters under 100/20 Mbps."""
    tiles = read_table(spark, base_dir, "tiles").select("quadkey", "type", "year", "quarter", "avg_d_kbps", "avg_u_kbps")
    return publish(slow_areas(tiles), f"{output_root(spark, out_dir, base_dir)}/slow_areas")


# ---------------------------------------------------------------- queries


def boundary_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shapes of the allowed regions with part and ring counts."""
    return shapes(state_regions(spark, base_dir))


def tile_scan(
    spark: SparkSession,
    base_dir: str,
    types: Sequence[str] = ("fixed", "mobile"),
    quarters: Sequence[tuple[int, int]] = ((2026, 1), (2026, 2)),
) -> DataFrame:
    """Tile columns of the chosen types and quarters; fails on a missing quarter."""
    wanted = [(t, yr, q) for t in types for yr, q in quarters]
    return scan_tiles(spark, base_dir, wanted)


def latest_tile_quarter(spark: SparkSession, base_dir: str, as_of: tuple[int, int] = AS_OF, lookback: int = LOOKBACK) -> DataFrame:
    """Newest quarter per network type within the look-back window."""
    tiles = read_table(spark, base_dir, "tiles").select("type", "year", "quarter")
    return ops.latest_quarters(tiles, as_of[0], as_of[1], lookback)


def tile_region_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every tile row with the region (territories included) that strictly contains it."""
    tiles = read_table(spark, base_dir, "tiles").select("quadkey", "type", "year", "quarter", "tile_x", "tile_y")
    return points_in_regions(tiles, read_table(spark, base_dir, "boundaries"))


def trend_pivot(spark: SparkSession, base_dir: str, periods: Sequence[tuple[int, int]] = PIVOT_PERIODS) -> DataFrame:
    """Three quarters' medians and both changes per (state, network)."""
    return ops.trend_pivot(trend(spark, base_dir, periods), periods)


def measured_vs_advertised(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measured fixed median download against each technology's advertised median."""
    return ops.measured_vs_advertised(latest_speed(spark, base_dir), availability_summary(spark, base_dir))


def boundary_geojson_scan(spark: SparkSession, geojson_path: str) -> DataFrame:
    """Shapes of the allowed regions from GeoJSON feature lines, with part and ring counts."""
    return shapes(allowed_regions(read_geojson_regions(spark, geojson_path)))
