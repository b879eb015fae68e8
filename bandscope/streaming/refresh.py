"""Streaming refreshes: recompute the summaries a batch of new files touches.

Both jobs land each micro-batch (as weighted offer rows, or as tiles matched
to their state) in merged runs partitioned by the summary key, see
:mod:`bandscope.streaming.landing`: however many small batches arrive, a key has
few files, and a replayed batch adds nothing.  The keys a batch touches (states,
or network type and quarter) are few, so they are collected to parameterise the
partition-pruned recomputation, which always reads all landed rows of a touched
key, never just the new batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandscope.operators import market as market_ops
from bandscope.operators import speed as speed_ops
from bandscope.operators.spatial import points_in_regions
from bandscope.sinks.tables import output_root, overwrite_partitions, replace_partitions
from bandscope.sources.boundaries import allowed_regions
from bandscope.sources.streams import read_table_stream, stream_key
from bandscope.sources.tables import read_table
from bandscope.sources.tiles import TILE_COLUMNS
from bandscope.streaming.landing import land


def offers_state_refresh_stream(
    spark: SparkSession,
    base_dir: str,
    out_dir: str | None = None,
    *,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep the availability summary current as offer files arrive.

    Each batch is landed as weighted rows (identical state, label, brand and
    speeds counted together; see :func:`market_ops.weighted_offers`); every touched state is recomputed from all of its landed
    weighted rows, which hold everything the exact summary needs in far fewer
    rows than the filings, and its summary partition is replaced.
    Returns the summary table.
    """
    root = output_root(spark, out_dir)
    key = stream_key(base_dir, "offers")
    landed = f"{root}/offers_stream_runs/{key}"
    summary = f"{root}/offers_stream_summary/{key}"
    checkpoint = f"{root}/_checkpoints/offers_state_refresh/{key}"

    def refresh(batch: DataFrame, batch_id: int) -> None:
        offers = market_ops.resolve_offers(batch)
        landed_rows = land(market_ops.weighted_offers(offers), landed, batch_id, ["state_usps"], market_ops.merge_weighted)
        touched = [r["state_usps"] for r in offers.select("state_usps").distinct().collect()]
        if not touched:
            return
        all_rows = landed_rows.where(F.col("state_usps").isin(touched))
        fresh = market_ops.summary_from_weighted(all_rows)
        replace_partitions(spark, summary, fresh, ["state_usps"], [(s,) for s in touched])

    stream = read_table_stream(spark, base_dir, "offers", max_files_per_trigger=max_files_per_trigger)
    stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(refresh).trigger(
        availableNow=True
    ).start().awaitTermination()
    return spark.read.parquet(summary).select(*market_ops.SUMMARY_COLUMNS)


def tiles_quarter_refresh_stream(
    spark: SparkSession,
    base_dir: str,
    out_dir: str | None = None,
    *,
    max_files_per_trigger: int | None = None,
    boundaries_dir: str | None = None,
) -> DataFrame:
    """Keep the quarterly speed trend current as tile files arrive.

    Each batch's tiles are matched to their state once and landed by type,
    year and quarter; every touched quarter is recomputed from all of its
    landed matched tiles (no second spatial join) and its summary partition
    replaced.  The trend rows of the touched quarters, and of every
    later quarter of the same network type, are then rewritten, since their
    change from the previous row may have moved.  Returns the trend table.
    """
    root = output_root(spark, out_dir)
    key = stream_key(base_dir, "tiles")
    landed = f"{root}/tiles_stream_runs/{key}"
    quarters = f"{root}/tiles_stream_quarters/{key}"
    trend_table = f"{root}/tiles_stream_trend/{key}"
    checkpoint = f"{root}/_checkpoints/tiles_quarter_refresh/{key}"
    regions = allowed_regions(read_table(spark, boundaries_dir or base_dir, "boundaries"))
    qkeys = ["network_type", "year", "quarter"]

    def refresh(batch: DataFrame, batch_id: int) -> None:
        tiles = land(points_in_regions(batch.select(*TILE_COLUMNS), regions), landed, batch_id, ["type", "year", "quarter"])
        # Quarters of the batch's raw tiles, matched or not (bounded by
        # network types times quarters).
        touched = sorted(
            (r["type"], int(r["year"]), int(r["quarter"]))
            for r in batch.select("type", "year", "quarter").distinct().collect()
        )
        if not touched:
            return
        fresh = speed_ops.speed_summary(tiles.where(speed_ops.select_quarters(touched)))
        summary = replace_partitions(spark, quarters, fresh, qkeys, touched)
        # The quarter list is bounded by network types times quarters.
        present = sorted(
            (r["network_type"], int(r["year"]), int(r["quarter"]))
            for r in summary.select(*qkeys).distinct().collect()
        )
        # A state's previous row can lie several quarters back (states may
        # skip quarters), so every later quarter of a touched type may hold
        # a changed change; those partitions are rewritten too.
        affected = set(touched)
        for t, yr, q in touched:
            affected.update(p for p in present if p[0] == t and (p[1], p[2]) > (yr, q))
        trend = speed_ops.period_change(summary)
        changed = trend.where(speed_ops.select_quarters(sorted(affected), type_col="network_type"))
        overwrite_partitions(changed, trend_table, qkeys)

    stream = read_table_stream(spark, base_dir, "tiles", max_files_per_trigger=max_files_per_trigger)
    stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(refresh).trigger(
        availableNow=True
    ).start().awaitTermination()
    return spark.read.parquet(trend_table).select(*speed_ops.TREND_COLUMNS)
