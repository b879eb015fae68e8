"""CSV filings spread over a folder tree, with headers that differ between files.

Spark's CSV reader binds columns by position, so files whose headers list
the same columns in another order would be silently swapped.  The reader
here lists the files, lets executors read their header lines, and reads each
group of files sharing a header with a schema built from that header, so every
column binds by name; the driver opens no file.  Groups are then unioned by
name; a column a group lacks is null, and a missing state is taken from the
file's folder (``nj_fixed`` gives ``NJ``).
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from bandscope.sources.remote import file_paths, open_file


#: Bytes of a file that its header line is looked for in at a time.
HEADER_BYTES = 1 << 16


def _headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The column names of each file."""
    for batch in batches:
        names = []
        for path in batch.column(0).to_pylist():
            line = b""
            with open_file(path) as file:
                while b"\n" not in line and (more := file.read(HEADER_BYTES)):
                    line += more
            first = line.split(b"\n")[0].decode("utf-8-sig")
            names.append([c.strip().strip('"') for c in first.split(",")])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.list_(pa.string()))], ["path", "header"])


def folder_state(path: Column) -> Column:
    """Upper-cased prefix (before the first underscore) of a file's parent folder."""
    parent = F.element_at(F.split(path, "/"), -2)
    return F.upper(F.substring_index(parent, "_", 1))


def read_csv_tree(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    *,
    aliases: Mapping[str, str] | None = None,
    state_column: str | None = "state_usps",
    source_column: str | None = "source_file",
    suffix: str = ".csv",
    line_column: str | None = None,
) -> DataFrame:
    """Every CSV file under ``folder`` as one table with ``schema``, columns bound by name.

    ``aliases`` maps header names to schema names (for example ``state`` to
    ``state_usps``).  With ``state_column`` a null or missing state is filled
    from the file's folder; with ``source_column`` each row records its
    ``<folder>/<file>``.  With ``line_column`` each row gets a number that rises
    within its file; such files are read whole, one task each.  No files is an
    error.
    """
    files = file_paths(spark, folder, suffix).mapInArrow(_headers, "path string, header array<string>")
    groups = files.groupBy("header").agg(F.sort_array(F.collect_list("path"))).collect()
    if not groups:
        raise FileNotFoundError(f"no {suffix} files under {folder}")
    aliases = dict(aliases or {})
    types = {f.name: f.dataType for f in schema.fields}

    parts = []
    for header, paths in sorted(groups, key=lambda group: group[1]):
        named = [aliases.get(c, c) for c in header]
        file_schema = StructType([StructField(n, types.get(n, StringType()), True) for n in named])
        df = (
            spark.read.schema(file_schema)
            .option("header", True)
            .option("escape", '"')
            .option("mode", "FAILFAST")
            .option("multiLine", line_column is not None)
            .csv(paths)
            .withColumn("_path", F.col("_metadata.file_path"))
        )
        columns = []
        for f in schema.fields:
            if f.name == source_column and f.name not in named:
                columns.append(F.concat_ws("/", F.element_at(F.split("_path", "/"), -2), F.element_at(F.split("_path", "/"), -1)).alias(f.name))
            elif f.name in named:
                columns.append(F.col(f.name))
            else:
                columns.append(F.lit(None).cast(f.dataType).alias(f.name))
        out = df.select(*columns, "_path")
        if state_column:
            out = out.withColumn(state_column, F.coalesce(F.col(state_column), folder_state(F.col("_path"))))
        if line_column:
            out = out.withColumn(line_column, F.monotonically_increasing_id())
        parts.append(out.drop("_path"))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result
