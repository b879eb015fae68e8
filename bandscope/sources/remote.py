"""Files that Python code on executors opens itself, a part at a time.

Spark's readers hand a file to Python as a whole or as rows.  Where neither fits,
as for the members of an archive, executors open the file through Arrow, which
reads local and mounted folders, HDFS, S3, Google and Azure storage.
"""

from __future__ import annotations

import sys
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from bandscope.sinks.tables import path_exists

# Executors need no copy of this package: its functions are sent with their tasks.
cloudpickle.register_pickle_by_value(sys.modules["bandscope.sources"])


def open_file(path: str) -> pa.NativeFile:
    """The file at ``path``, as Spark writes paths, for reading at any position."""
    scheme, colon, rest = path.partition(":")
    if not colon or scheme == "file":
        return fs.LocalFileSystem().open_input_file("/" + (rest or path).lstrip("/"))
    system, name = fs.FileSystem.from_uri(quote(path, safe=":/@"))
    return system.open_input_file(name)


def file_paths(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """The ``path`` of each file under ``folder`` whose name ends so, in either case; no file is opened."""
    if not path_exists(spark, folder):
        raise FileNotFoundError(f"no folder {folder}")
    pattern = "*" + "".join(f"[{c.lower()}{c.upper()}]" if c.isalpha() else c for c in suffix)
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", "true")
    return files.load(folder).select("path")
