"""Publishing result tables.

Jobs write their results as Parquet under an output root and hand back a
DataFrame read from what was written, so the caller's actions read the
published files instead of re-running the plan.

The output root is, in order: the ``out_dir`` a caller passes; the session
setting ``spark.bandscope.output.dir``; or a folder under the session's
checkpoint directory (``spark.checkpoint.dir``), which on a cluster is the
shared folder every executor can reach; there each input folder has a folder
of its own, so results from different inputs stand side by side.  Only in
local mode, and only when no checkpoint folder is set, a temporary one is made.

Every run of a job writes a fresh folder, ``<table>.runs/<time>-<id>``, and
publishes it at the end by a mark inside.  A table's name stands for its newest
published run (:func:`read_published`): frames read from earlier runs stay
readable, and a run that fails leaves the table as it was.  Runs are never
deleted here; remove old ones when nothing reads them any more.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

OUTPUT_DIR_CONF = "spark.bandscope.output.dir"

#: Empty file that marks a run's folder as published; Spark's readers pass over it.
PUBLISHED = "_PUBLISHED"


def _checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's checkpoint folder.

    When none is configured and Spark runs in local mode (one machine, so a
    local folder is shared by every task), a fresh temporary folder is set as
    the checkpoint folder.  On a cluster the setting must name a shared folder.
    """
    sc = spark.sparkContext
    ck = sc.getCheckpointDir()
    if ck:
        return ck
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="bandscope-"))
        return sc.getCheckpointDir()
    return None


def output_root(spark: SparkSession, out_dir: str | None = None, source: str | None = None) -> str:
    """Folder that published tables made from the input folder ``source`` go to (see the module docstring)."""
    if out_dir:
        return out_dir.rstrip("/")
    conf = spark.conf.get(OUTPUT_DIR_CONF, None)
    if conf:
        return conf.rstrip("/")
    ck = _checkpoint_dir(spark)
    if ck:
        own = f"/{hashlib.sha1(source.rstrip('/').encode()).hexdigest()[:12]}" if source else ""
        return f"{ck.rstrip('/')}/bandscope-tables{own}"
    raise RuntimeError(
        f"No output folder: pass out_dir, set {OUTPUT_DIR_CONF}, or set spark.checkpoint.dir"
    )


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the checkpoint directory for intermediate tables."""
    ck = _checkpoint_dir(spark)
    if not ck:
        raise RuntimeError("spark.checkpoint.dir is not set; it must name a shared folder")
    return f"{ck.rstrip('/')}/bandscope-scratch/{name}-{uuid.uuid4().hex}"


def publish(
    df: DataFrame,
    path: str,
    *,
    partition_by: list[str] | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Write ``df`` as the newest run of the table at ``path`` and return it read back.

    The read-back keeps the column order and types of ``df`` (partition
    columns included), so a partitioned table reads back like the frame that
    was written.
    """
    spark, columns = df.sparkSession, df.columns
    out_schema = schema or df.schema
    run = new_run(path)
    if partition_by:
        # Rebalance on the partition columns: adaptive execution groups each
        # partition value's rows into few tasks (few files per partition) and
        # splits a value that holds a large share of the rows across several
        # tasks, so a hot state never lands on a single writer.
        df.hint("rebalance", *partition_by).write.partitionBy(*partition_by).parquet(run)
    else:
        df.write.parquet(run)
    finish_run(spark, run)
    return spark.read.schema(out_schema).parquet(run).select(*columns)


def _runs_folder(path: str) -> str:
    return f"{path.rstrip('/')}.runs"


def new_run(path: str) -> str:
    """A fresh folder name for a run of the table at ``path``; later runs sort after earlier ones."""
    return f"{_runs_folder(path)}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def finish_run(spark: SparkSession, run: str) -> None:
    """Publish a run whose files are all written."""
    fs, mark = _file_system(spark, f"{run}/{PUBLISHED}")
    fs.create(mark).close()


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, and ``path`` as it wants it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def published_run(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest published run of the table at ``path``; None if there is none."""
    fs, folder = _file_system(spark, _runs_folder(path))
    if not fs.exists(folder):
        return None
    for run in sorted((status.getPath().toString() for status in fs.listStatus(folder)), reverse=True):
        if path_exists(spark, f"{run}/{PUBLISHED}"):
            return run
    return None


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The table at ``path`` as its newest published run left it."""
    run = published_run(spark, path)
    if run is None:
        raise FileNotFoundError(f"nothing has been published at {path}")
    return spark.read.parquet(run)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _file_system(spark, path)
    return bool(fs.exists(hpath))


def _key_match(keys: list[str], values: list[tuple]):
    """Predicate: the row's ``keys`` equal one of the ``values`` tuples."""
    from pyspark.sql import functions as F

    cond = F.lit(False)
    for tup in values:
        one = F.lit(True)
        for k, v in zip(keys, tup):
            one = one & F.col(k).eqNullSafe(F.lit(v))
        cond = cond | one
    return cond


def replace_partitions(
    spark: SparkSession,
    table: str,
    new_rows: DataFrame,
    keys: list[str],
    values: list[tuple],
) -> DataFrame:
    """Replace every row of the partitions ``values`` (tuples over ``keys``) of ``table``.

    Only those partitions are written: the files of all others stay, also when
    a write fails, and running it again repairs the chosen ones.  A chosen
    partition without new rows ends with no rows; the table is created when
    absent.  The table is partitioned by ``keys``.

    The new rows are written to a folder of their own first, since they may
    come from the table itself.
    """
    columns = new_rows.columns
    staged = publish(new_rows, scratch_path(spark, "replace"))
    overwrite_partitions(staged, table, keys)
    stored = spark.read.schema(new_rows.schema).parquet(table).select(*columns, "_metadata.file_path")
    filled = {tuple(r) for r in staged.select(*keys).distinct().collect()}
    gone = [v for v in values if tuple(v) not in filled]
    if gone:
        files = stored.where(_key_match(keys, gone)).select("file_path").distinct().collect()
        nothing = staged.drop(*keys).limit(0)
        for folder in {"/".join(r[0].split("/")[-len(keys) - 1 : -1]) for r in files}:
            nothing.write.mode("overwrite").parquet(f"{table}/{unquote(folder)}")
    return spark.read.schema(new_rows.schema).parquet(table).select(*columns)


def overwrite_partitions(df: DataFrame, table: str, keys: list[str]) -> None:
    """Overwrite only the partitions of ``table`` that ``df`` has rows for (idempotent)."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(table)
