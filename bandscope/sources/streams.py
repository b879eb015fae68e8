"""Streaming reads of input tables that grow by new files."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from bandscope.sources.tables import INPUT_SCHEMAS, table_path


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def read_table_stream(
    spark: SparkSession,
    base_dir: str,
    name: str,
    *,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the files of input table ``name`` with its declared schema.

    A table stored as a folder is streamed as new files land in it; a table
    stored as one file is streamed from its folder, restricted to that file
    name.  Files are taken however old they are: by default Spark skips those
    dated a week before the newest, which would lose late deliveries.
    """
    path = table_path(base_dir, name)
    reader = spark.readStream.schema(INPUT_SCHEMAS[name]).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir.rstrip("/"))


def stream_key(base_dir: str, name: str) -> str:
    """Stable short name for the stream of one source, used to name its sink and checkpoint."""
    digest = hashlib.sha1(table_path(base_dir, name).encode()).hexdigest()[:12]
    return f"{name}-{digest}"
