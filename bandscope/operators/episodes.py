"""Unbroken runs in ordered history: areas that stay slow, connections that keep failing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bandscope.operators.coverage import STANDARD_DOWN_MBPS, STANDARD_UP_MBPS
from bandscope.sinks.tables import publish, scratch_path

DAY_SECONDS = 86_400


def slow_areas(tiles: DataFrame, digits: int = 9) -> DataFrame:
    """Per area and network type: how many quarters were slow, in what runs, and since when.

    An area is the square that the first ``digits`` of a tile's key name.  A
    quarter is slow when a median speed misses the standard; quarters without
    tiles do not break a run.  The medians are taken within one area's quarter,
    which holds at most 4 to the power of the remaining digits tiles.
    """
    keys = ["area", "network_type"]
    quarters = tiles.groupBy(
        F.substring("quadkey", 1, digits).alias("area"), F.col("type").alias("network_type"), "year", "quarter"
    ).agg(F.median("avg_d_kbps").alias("down"), F.median("avg_u_kbps").alias("up"))
    # Compared in whole kbps, where a median is exact.
    slow = (F.col("down") < STANDARD_DOWN_MBPS * 1000) | (F.col("up") < STANDARD_UP_MBPS * 1000)
    quarters = quarters.withColumn("slow", F.coalesce(slow, F.lit(False)))
    # Quarters with the same number of fast ones up to them form one run.
    so_far = Window.partitionBy(*keys).orderBy("year", "quarter")
    runs = (
        quarters.withColumn("run", F.count_if(~F.col("slow")).over(so_far))
        .groupBy(*keys, "run")
        .agg(
            F.count(F.lit(1)).alias("quarters"),
            F.count_if("slow").alias("length"),
            F.min(F.when(F.col("slow"), F.struct("year", "quarter"))).alias("since"),
            F.max(F.struct("year", "quarter", "down", "up")).alias("latest"),
        )
    )
    current = F.max(F.struct("run", "length", "since", "latest"))
    areas = runs.groupBy(*keys).agg(
        F.sum("quarters").alias("quarters"),
        F.sum("length").alias("slow_quarters"),
        F.max("length").alias("longest_slow_run"),
        current.alias("now"),
    )
    return areas.select(
        *keys,
        "quarters",
        "slow_quarters",
        "longest_slow_run",
        F.col("now.length").alias("current_slow_run"),
        F.col("now.since.year").alias("slow_since_year"),
        F.col("now.since.quarter").alias("slow_since_quarter"),
        F.col("now.latest.year").alias("latest_year"),
        F.col("now.latest.quarter").alias("latest_quarter"),
        (F.col("now.latest.down") / 1000).alias("latest_down_mbps"),
        (F.col("now.latest.up") / 1000).alias("latest_up_mbps"),
    )


FAILURES = {"download_failures": "download_mbps", "upload_failures": "upload_mbps", "ping_failures": "latency_avg_ms"}


def incidents(samples: DataFrame) -> DataFrame:
    """Per label: each longest run of samples in which a measurement failed.

    Samples of one label and time count as one, in which a measurement failed
    only if it failed in all of them.  ``recovered_ts`` is the next sample, null
    when none follows.

    A label may hold a large share of all samples, so runs are first found
    within each label's days, in separate tasks.  Only a day's first and last
    run can reach into another day; those alone are ordered per label.
    """
    day = ["label", "day"]
    failed = [F.bool_and(F.col(metric).isNull()).alias(name) for name, metric in FAILURES.items()]
    moments = samples.withColumn("day", F.floor(F.col("ts") / DAY_SECONDS)).groupBy(*day, "ts").agg(*failed)
    works = ~(F.col("download_failures") | F.col("upload_failures") | F.col("ping_failures"))

    # A run starts with the sample where all worked, if the day has one before it.
    in_day = Window.partitionBy(*day)
    runs = (
        moments.withColumn("works", works)
        .withColumn("run", F.count_if("works").over(in_day.orderBy("ts")))
        .groupBy(*day, "run")
        .agg(
            F.min(F.when(F.col("works"), F.col("ts"))).alias("worked_ts"),
            F.min(F.when(~F.col("works"), F.col("ts"))).alias("start_ts"),
            F.max(F.when(~F.col("works"), F.col("ts"))).alias("last_ts"),
            F.count_if(~F.col("works")).alias("samples"),
            *(F.count_if(name).alias(name) for name in FAILURES),
        )
        .withColumn("recovered_ts", F.lead("worked_ts").over(in_day.orderBy("run")))
        .withColumn("edge", (F.col("run") == F.min("run").over(in_day)) | F.col("recovered_ts").isNull())
    )
    runs = publish(runs, scratch_path(samples.sparkSession, "daily-runs"))

    # Among the edges, a run without a working sample goes on from the day before.
    by_label = Window.partitionBy("label")
    across = (
        runs.where("edge")
        .withColumn("whole", F.count("worked_ts").over(by_label.orderBy("day", "run")))
        .groupBy("label", "whole")
        .agg(
            F.min("worked_ts").alias("worked_ts"),
            F.min("start_ts").alias("start_ts"),
            F.max("last_ts").alias("last_ts"),
            F.max("recovered_ts").alias("recovered_ts"),
            *(F.sum(name).alias(name) for name in ("samples", *FAILURES)),
        )
        .withColumn("recovered_ts", F.coalesce("recovered_ts", F.lead("worked_ts").over(by_label.orderBy("whole"))))
    )

    def columns(found: DataFrame) -> DataFrame:
        lasted: Column = F.col("recovered_ts") - F.col("start_ts")
        return found.where("samples > 0").select(
            "label", "start_ts", "last_ts", "recovered_ts", lasted.alias("duration_s"), "samples", *FAILURES
        )

    return columns(runs.where("NOT edge")).unionByName(columns(across))
