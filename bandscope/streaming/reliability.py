"""Streaming probe-log ingest and live reliability summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bandscope.operators import reliability as ops
from bandscope.sinks.tables import output_root, publish, read_published
from bandscope.sources.streams import read_table_stream, stream_key
from bandscope.streaming.landing import land


def _paths(spark: SparkSession, base_dir: str, out_dir: str | None, table: str) -> tuple[str, str]:
    root = output_root(spark, out_dir)
    key = stream_key(base_dir, "probe_logs")
    return f"{root}/{table}/{key}", f"{root}/_checkpoints/{table}/{key}"


def sample_ingest_stream(
    spark: SparkSession,
    base_dir: str,
    out_dir: str | None = None,
    *,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append a sample per arriving probe log row to the samples table.

    The Parquet file sink commits each micro-batch in its log together with
    the checkpointed source offsets, so after a stop the stream resumes and
    every input row lands exactly once.  Returns the samples table.
    """
    table, checkpoint = _paths(spark, base_dir, out_dir, "samples")
    logs = read_table_stream(spark, base_dir, "probe_logs", max_files_per_trigger=max_files_per_trigger)
    query = (
        ops.samples(logs)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(table)
    )
    query.awaitTermination()
    return spark.read.parquet(table).select(*ops.SAMPLE_COLUMNS)


def reliability_stream(
    spark: SparkSession,
    base_dir: str,
    out_dir: str | None = None,
    *,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep the per-label summary over all history current as probe logs arrive.

    The history is a table of value counts that each batch adds to, not stream
    state, so exact medians cost no memory; see
    :func:`reliability_stream_approx` for a variant that keeps no history.
    """
    table, checkpoint = _paths(spark, base_dir, out_dir, "reliability_counted")
    logs = read_table_stream(spark, base_dir, "probe_logs", max_files_per_trigger=max_files_per_trigger)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        counts = land(ops.value_counts(ops.samples(batch)), f"{table}-counts", batch_id, combine=ops.merge_value_counts)
        publish(ops.summary_from_counts(counts), table)

    logs.writeStream.option("checkpointLocation", checkpoint).foreachBatch(refresh).trigger(
        availableNow=True
    ).start().awaitTermination()
    return read_published(spark, table).select(*ops.SUMMARY_COLUMNS)


def reliability_stream_approx(
    spark: SparkSession,
    base_dir: str,
    out_dir: str | None = None,
    *,
    max_files_per_trigger: int | None = None,
    accuracy: int = 10000,
) -> DataFrame:
    """Like :func:`reliability_stream`, with approximate medians in bounded memory.

    The whole summary is stream state, a bounded sketch per label and metric.
    The medians come from ``percentile_approx``; each is one of the label's
    values with rank error at most ``1 / accuracy`` of the value count.
    All other columns are exact.
    """
    table, checkpoint = _paths(spark, base_dir, out_dir, "reliability_live_approx")
    logs = read_table_stream(spark, base_dir, "probe_logs", max_files_per_trigger=max_files_per_trigger)
    running = ops.samples(logs).groupBy("label").agg(*ops.summary_aggregates(ops.approx_median(accuracy)))

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        # Complete mode hands over the whole summary every batch.
        publish(ops.round_summary(batch), table)

    running.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish_batch).trigger(
        availableNow=True
    ).start().awaitTermination()
    return read_published(spark, table).select(*ops.SUMMARY_COLUMNS)
