"""Connection reliability jobs over raw probe logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandscope.operators import reliability as ops
from bandscope.operators.episodes import incidents
from bandscope.operators.speed import speed_summary
from bandscope.operators.standing import share_below
from bandscope.plans.speed import AS_OF, LOOKBACK, market_tests
from bandscope.sinks.tables import output_root, publish, scratch_path
from bandscope.sources.tables import read_table
from bandscope.sources.tiles import latest_tile_quarters


def probe_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Packet loss, mean reply time and jitter per probe."""
    logs = read_table(spark, base_dir, "probe_logs").select("ts", "label", "ping_output")
    return ops.parse_ping(logs).select("ts", "label", "latency_avg_ms", "latency_jitter_ms", "packet_loss_pct")


def transfer_throughput(spark: SparkSession, base_dir: str) -> DataFrame:
    """Download and upload throughput in Mbps per probe."""
    logs = read_table(spark, base_dir, "probe_logs")
    return ops.transfer_throughput(logs).select("ts", "label", "download_mbps", "upload_mbps")


def samples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Connectivity samples computed in batch from every probe log row."""
    return ops.samples(read_table(spark, base_dir, "probe_logs"))


def reliability_report_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the per-label reliability summary."""
    summary = ops.reliability_summary(samples(spark, base_dir))
    return publish(summary, f"{output_root(spark, out_dir, base_dir)}/reliability_summary")


def incident_log_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish each connection's incidents: when measurements began to fail, and when all worked again."""
    return publish(incidents(samples(spark, base_dir)), f"{output_root(spark, out_dir, base_dir)}/incidents")


def market_overlay_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish where each label's own speed and latency stand among the market's latest tests."""
    latest = latest_tile_quarters(spark, base_dir, AS_OF, LOOKBACK)
    tests = publish(market_tests(spark, base_dir, latest), scratch_path(spark, "market-tests"))
    tests = tests.withColumnRenamed("type", "network_type")
    market = speed_summary(tests, ["network_type"])
    own = ops.reliability_summary(samples(spark, base_dir)).select(
        "label",
        F.col("download_mbps_median").alias("personal_down_mbps"),
        F.col("upload_mbps_median").alias("personal_up_mbps"),
        F.col("latency_avg_ms_median").alias("personal_latency_ms"),
    )
    own = publish(own, scratch_path(spark, "own-speeds"))
    pairs = own.withColumn("network_type", F.explode(F.array(*(F.lit(kind) for kind, _, _ in latest)))).join(market, ["network_type"])

    # Less latency is better, so latencies are compared with their sign turned.
    def metrics(down, up, latency):
        each = (("down", down), ("up", up), ("latency", -latency))
        return F.inline(F.array(*(F.struct(F.lit(m).alias("metric"), v.cast("double").alias("value")) for m, v in each)))

    marks = pairs.select("label", "network_type", metrics(*(F.col(f"personal_{m}") for m in ("down_mbps", "up_mbps", "latency_ms"))))
    values = tests.select("network_type", metrics(F.col("avg_d_kbps") / 1000, F.col("avg_u_kbps") / 1000, F.col("avg_lat_ms")))
    ahead = share_below(values, marks, ["network_type", "metric"])
    ahead = ahead.groupBy(F.col("label").alias("_label"), F.col("network_type").alias("_type")).agg(
        *(F.max(F.when(F.col("metric") == m, F.col("below_pct"))).alias(f"{m}_ahead_pct") for m in ("down", "up", "latency"))
    )
    overlay = pairs.join(
        ahead, F.col("label").eqNullSafe(F.col("_label")) & (F.col("network_type") == F.col("_type")), "left"
    ).select(
        "label",
        "network_type",
        "personal_down_mbps",
        "personal_up_mbps",
        "personal_latency_ms",
        F.col("median_down_mbps").alias("market_down_mbps"),
        F.col("median_up_mbps").alias("market_up_mbps"),
        F.col("median_latency_ms").alias("market_latency_ms"),
        "down_ahead_pct",
        "up_ahead_pct",
        "latency_ahead_pct",
    )
    return publish(overlay, f"{output_root(spark, out_dir, base_dir)}/market_overlay")
