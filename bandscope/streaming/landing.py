"""Rows of past micro-batches, kept in a few merged runs.

A stream of small batches would leave a table of ever more small files.  Here
batches are merged as a binary counter carries: batch 1 is written to level 0,
batch 2 together with it to level 1, batch 3 to level 0 again, batch 4 with both
to level 2.  After ``n`` batches at most ``log2(n) + 1`` levels hold them all, and
each row has been rewritten as often at most.

A batch only ever writes a level that no later read needs, and reads levels that
earlier batches finished.  Spark repeats at most its latest batch, so a repeated
batch finds the same levels and writes the same rows again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame


def live_levels(batches: int) -> list[int]:
    """Levels that hold the rows of the first ``batches`` batches."""
    return [level for level in range(batches.bit_length()) if batches >> level & 1]


def land(
    rows: DataFrame,
    folder: str,
    batch_id: int,
    partition_by: Sequence[str] = (),
    combine: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add a batch's ``rows`` to ``folder`` and return the rows of all batches so far.

    ``combine`` may shrink merged rows, for example by adding up counts; it must
    keep their columns.  Batches are numbered from 0 without gaps, as streams
    number them.
    """
    spark, schema = rows.sparkSession, rows.schema

    def read(levels: Sequence[int]) -> DataFrame:
        reader = spark.read.schema(schema).option("basePath", folder)
        return reader.parquet(*(f"{folder}/merge_level={level}" for level in levels)).select(*schema.names)

    live = live_levels(batch_id + 1)
    level = live[0]
    if level:
        rows = rows.unionByName(read(range(level)))
        rows = combine(rows) if combine else rows
    if partition_by:
        rows = rows.hint("rebalance", *partition_by)
    rows.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{folder}/merge_level={level}")
    return read(live)
