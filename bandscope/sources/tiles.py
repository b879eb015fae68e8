"""Speed-test tile scans by network type and quarter."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from bandscope.operators.speed import latest_quarters, select_quarters
from bandscope.sources.tables import read_table

TILE_COLUMNS = ["tile_x", "tile_y", "avg_d_kbps", "avg_u_kbps", "avg_lat_ms", "tests", "type", "year", "quarter"]


def scan_tiles(
    spark: SparkSession,
    base_dir: str,
    wanted: Sequence[tuple[str, int, int]],
    columns: Sequence[str] = TILE_COLUMNS,
    *,
    check: bool = True,
) -> DataFrame:
    """Tile rows of the wanted (type, year, quarter) combinations, only ``columns``.

    The combinations become a literal predicate, so the scan reads only the
    needed columns and skips row groups (or partitions) of other quarters.
    With ``check``, a wanted combination without rows fails, naming it;
    finding that out reads only the type, year and quarter columns.
    """
    tiles = read_table(spark, base_dir, "tiles").where(select_quarters(wanted))
    if not check:
        return tiles.select(*columns)
    present = {
        (r["type"], r["year"], r["quarter"])
        for r in tiles.select("type", "year", "quarter").distinct().collect()
    }
    missing = [w for w in wanted if tuple(w) not in present]
    if missing:
        t, yr, q = missing[0]
        raise ValueError(f"no tiles for network type {t} in {yr}Q{q}")
    return tiles.select(*columns)


def latest_tile_quarters(spark: SparkSession, base_dir: str, as_of: tuple[int, int], lookback: int) -> list[tuple[str, int, int]]:
    """Newest quarter per network type within the look-back window, as a short list.

    The list is bounded by the number of network types; it parameterises
    the partition-pruned scan of the chosen quarters.
    """
    tiles = read_table(spark, base_dir, "tiles").select("type", "year", "quarter")
    rows = latest_quarters(tiles, as_of[0], as_of[1], lookback).collect()
    return sorted((r["type"], int(r["year"]), int(r["quarter"])) for r in rows)
