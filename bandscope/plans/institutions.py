"""Community anchor institution jobs."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandscope.operators import institutions as ops
from bandscope.operators.coverage import meets_standard
from bandscope.operators.nearest import nearest_site
from bandscope.plans.speed import AS_OF, LOOKBACK
from bandscope.sinks.tables import output_root, publish
from bandscope.sources.tables import read_table
from bandscope.sources.tiles import latest_tile_quarters, scan_tiles


def institution_points_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish map points and one payload folder: labels, points and the summary.

    The payload holds ``labels`` (one JSON object per type code),
    ``points`` (one JSON array ``[latitude, longitude, type, state]`` per
    line, written by every task in parallel) and ``summary`` (the long-form
    summary rows as JSON lines).
    """
    root = output_root(spark, out_dir, base_dir)
    inst = read_table(spark, base_dir, "institutions")
    points = publish(ops.map_points(inst), f"{root}/institution_points")
    payload = f"{root}/institution_payload"
    as_array = F.to_json(
        F.array(
            F.col("latitude").cast("variant"),
            F.col("longitude").cast("variant"),
            F.col("type").cast("variant"),
            F.col("state").cast("variant"),
        )
    )
    writes = [
        lambda: ops.type_labels(spark).coalesce(1).write.mode("overwrite").json(f"{payload}/labels"),
        lambda: points.select(as_array.alias("value")).write.mode("overwrite").text(f"{payload}/points"),
        lambda: ops.point_summary(inst).coalesce(1).write.mode("overwrite").json(f"{payload}/summary"),
    ]
    # The three parts are independent Spark jobs; run them concurrently.
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        for done in [pool.submit(write) for write in writes]:
            done.result()
    return points


def institution_speed_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the nearest measured fixed-network speed of every mapped institution."""
    measures = ["quadkey", "avg_d_kbps", "avg_u_kbps", "avg_lat_ms"]
    latest = [q for q in latest_tile_quarters(spark, base_dir, AS_OF, LOOKBACK) if q[0] == "fixed"]
    tiles = scan_tiles(spark, base_dir, latest, ["tile_x", "tile_y", *measures], check=False)
    places = read_table(spark, base_dir, "institutions").where(
        ops.mappable() & ~F.isnan("latitude") & ~F.isnan("longitude")
    )
    sites = tiles.withColumnsRenamed({"tile_y": "latitude", "tile_x": "longitude"})
    speeds = nearest_site(places, sites, measures).select(
        "cai_id",
        "state",
        "type",
        "quadkey",
        "distance_km",
        (F.col("avg_d_kbps") / 1000).alias("down_mbps"),
        (F.col("avg_u_kbps") / 1000).alias("up_mbps"),
        F.col("avg_lat_ms").alias("latency_ms"),
    )
    speeds = speeds.withColumn("meets_standard", meets_standard("down_mbps", "up_mbps"))
    return publish(speeds, f"{output_root(spark, out_dir, base_dir)}/institution_speed")


def institution_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable, mapped and rejected totals, counts by type, territories and states."""
    return ops.point_summary(read_table(spark, base_dir, "institutions"))


def point_density(spark: SparkSession, base_dir: str, cell: float = 0.5) -> DataFrame:
    """Mappable institutions per grid cell and type."""
    return ops.point_density(read_table(spark, base_dir, "institutions"), cell)
