"""Declared schemas of the twelve input tables and a reader that enforces them.

Every job reads its inputs through :func:`read_table`, so columns are bound by
name with the declared types instead of being inferred per file.  Jobs then
select only the columns they need; Catalyst prunes the Parquet read to those
columns and pushes their filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


POINT = StructType([StructField("x", DoubleType(), True), StructField("y", DoubleType(), True)])
# parts -> rings (first the outer ring, then holes) -> closed vertex list
GEOMETRY = ArrayType(ArrayType(ArrayType(POINT)))

INPUT_SCHEMAS: dict[str, StructType] = {
    "offers": _schema(
        ("frn", StringType()),
        ("provider_id", LongType()),
        ("brand_name", StringType()),
        ("location_id", LongType()),
        ("technology", IntegerType()),
        ("max_advertised_download_speed", FloatType()),
        ("max_advertised_upload_speed", FloatType()),
        ("low_latency", IntegerType()),
        ("business_residential_code", StringType()),
        ("state_usps", StringType()),
        ("block_geoid", StringType()),
        ("h3_res8_id", StringType()),
        ("source_file", StringType()),
    ),
    "tiles": _schema(
        ("quadkey", StringType()),
        ("tile_x", DoubleType()),
        ("tile_y", DoubleType()),
        ("avg_d_kbps", LongType()),
        ("avg_u_kbps", LongType()),
        ("avg_lat_ms", LongType()),
        ("tests", LongType()),
        ("devices", LongType()),
        ("type", StringType()),
        ("year", IntegerType()),
        ("quarter", IntegerType()),
    ),
    "boundaries": _schema(
        ("stusps", StringType()),
        ("name", StringType()),
        ("geometry_type", StringType()),
        ("geometry", GEOMETRY),
    ),
    "projects": _schema(
        ("project_id", StringType()),
        ("state", StringType()),
        ("bead_support", DoubleType()),
        ("project_type", StringType()),
        ("subgrantee", StringType()),
        ("award_date", StringType()),
    ),
    "locations": _schema(
        ("project_id", StringType()),
        ("location_id", LongType()),
        ("technology", IntegerType()),
        ("state", StringType()),
    ),
    "unfunded": _schema(
        ("location_id", LongType()),
        ("classification", IntegerType()),
        ("reason", IntegerType()),
        ("state", StringType()),
    ),
    "institutions": _schema(
        ("cai_id", LongType()),
        ("type", StringType()),
        ("state", StringType()),
        ("latitude", DoubleType()),
        ("longitude", DoubleType()),
        ("name", StringType()),
    ),
    "probe_logs": _schema(
        ("ts", DoubleType()),
        ("label", StringType()),
        ("ping_output", StringType()),
        ("down_bytes", LongType()),
        ("down_seconds", DoubleType()),
        ("down_ok", BooleanType()),
        ("up_bytes", LongType()),
        ("up_seconds", DoubleType()),
        ("up_ok", BooleanType()),
    ),
    "plans": _schema(
        ("technology", StringType()),
        ("provider", StringType()),
        ("plan", StringType()),
        ("monthly_price_usd", DoubleType()),
        ("advertised_mbps_down", DoubleType()),
        ("cost_per_mbps_usd", DoubleType()),
        ("as_of", StringType()),
        ("source", StringType()),
    ),
    "top_providers": _schema(
        ("state_usps", StringType()),
        ("technology", StringType()),
        ("provider", StringType()),
        ("coverage_pct", DoubleType()),
        ("source_url", StringType()),
        ("as_of", StringType()),
        ("note", StringType()),
    ),
    "provider_prices": _schema(
        ("provider", StringType()),
        ("technology", StringType()),
        ("plan", StringType()),
        ("monthly_price_usd", DoubleType()),
        ("advertised_mbps_down", DoubleType()),
        ("source_url", StringType()),
        ("as_of", StringType()),
        ("notes", StringType()),
    ),
    "state_figures": _schema(
        ("source_file", StringType()),
        ("line", IntegerType()),
        ("figure", StringType()),
        ("state", StringType()),
        ("state_usps", StringType()),
        ("series_id", StringType()),
        ("date", StringType()),
        ("value", StringType()),
    ),
}


def table_path(base_dir: str, name: str) -> str:
    """Location of input table ``name`` under ``base_dir`` (one Parquet file or folder)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, *, with_order: bool = False) -> DataFrame:
    """Read input table ``name`` from ``base_dir`` with its declared schema.

    With ``with_order`` the stored order is exposed as two extra columns,
    ``_file`` and ``_row`` (the file path and the row index within it), which
    is the tie-break for "the row that comes first in the table".
    """
    df = spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(base_dir, name))
    if with_order:
        df = df.select("*", "_metadata.file_path", "_metadata.row_index").withColumnsRenamed(
            {"file_path": "_file", "row_index": "_row"}
        )
    return df
