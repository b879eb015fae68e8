"""Availability filings delivered as zip archives of CSV files.

Spark's CSV reader does not open zip archives.  Executors list the members of
each archive from its directory, then every member is a task of its own: it is
unpacked as a stream and goes through Arrow's CSV reader block by block, with
declared column types and its state stamped on every row.  So a task holds one
block, whatever the size of the archive, and a large archive is read by many.
"""

from __future__ import annotations

import zipfile
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.csv as pacsv
from pyspark.sql import DataFrame, SparkSession

from bandscope.sources.remote import file_paths, open_file
from bandscope.sources.tables import INPUT_SCHEMAS

# Arrow types of the offers columns, matching the declared Spark schema.
_ARROW_TYPES = {
    "frn": pa.string(),
    "provider_id": pa.int64(),
    "brand_name": pa.string(),
    "location_id": pa.int64(),
    "technology": pa.int32(),
    "max_advertised_download_speed": pa.float32(),
    "max_advertised_upload_speed": pa.float32(),
    "low_latency": pa.int32(),
    "business_residential_code": pa.string(),
    "state_usps": pa.string(),
    "block_geoid": pa.string(),
    "h3_res8_id": pa.string(),
    "source_file": pa.string(),
}
_COLUMNS = [f.name for f in INPUT_SCHEMAS["offers"].fields]
_ARROW_SCHEMA = pa.schema([(c, _ARROW_TYPES[c]) for c in _COLUMNS])


def _archive_state(path: str) -> str:
    """State of an archive from its folder name (``nj_fixed`` gives ``NJ``)."""
    folder = path.rstrip("/").split("/")[-2]
    return folder.split("_")[0].upper()


def _member_tables(file, member: str, state: str) -> Iterator[pa.Table]:
    """The rows of one CSV member, block by block.  Only an empty field is null; text such as NA stays text."""
    convert = pacsv.ConvertOptions(
        column_types={c: t for c, t in _ARROW_TYPES.items() if c != "source_file"},
        null_values=[""],
        strings_can_be_null=True,
    )
    for block in pacsv.open_csv(file, convert_options=convert):
        yield _offers_table(pa.Table.from_batches([block]), member, state)


def _offers_table(table: pa.Table, member: str, state: str) -> pa.Table:
    n = table.num_rows
    columns = []
    for name in _COLUMNS:
        if name == "source_file":
            columns.append(pa.array([member] * n, pa.string()))
        elif name == "state_usps":
            given = table.column(name) if name in table.column_names else pa.nulls(n, pa.string())
            filled = pa.compute.fill_null(given.cast(pa.string()), state)
            columns.append(filled)
        elif name in table.column_names:
            columns.append(table.column(name).cast(_ARROW_TYPES[name]))
        else:
            columns.append(pa.nulls(n, _ARROW_TYPES[name]))
    return pa.Table.from_arrays(columns, schema=_ARROW_SCHEMA)


def _list_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch.column(0).to_pylist():
            with open_file(path) as file, zipfile.ZipFile(file) as archive:
                members = [name for name in archive.namelist() if name.lower().endswith(".csv")]
            yield pa.RecordBatch.from_pydict({"path": [path] * len(members), "member": pa.array(members, pa.string())})


def _read_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, member in zip(*(c.to_pylist() for c in batch.columns)):
            folder = path.rstrip("/").split("/")[-2]
            with open_file(path) as file, zipfile.ZipFile(file) as archive, archive.open(member) as rows:
                for table in _member_tables(rows, f"{folder}/{member}", _archive_state(path)):
                    yield from table.to_batches(max_chunksize=65536)


def read_zipped_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Offers rows from every ``*.zip`` archive under ``folder``, stamped with the state.

    A row without a state takes the upper-cased prefix of its archive's
    folder; ``source_file`` is ``<folder>/<member>``.  No archives is an error.
    """
    archives = file_paths(spark, folder, ".zip")
    if archives.isEmpty():
        raise FileNotFoundError(f"no zip archives under {folder}")
    members = archives.mapInArrow(_list_members, "path string, member string")
    return members.repartition(max(1, members.count())).mapInArrow(_read_members, INPUT_SCHEMAS["offers"])
