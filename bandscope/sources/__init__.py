"""Readers for the raw input tables and for landed files."""

from bandscope.sources.boundaries import allowed_regions, read_geojson_regions, shapes
from bandscope.sources.csv_files import read_csv_tree
from bandscope.sources.streams import read_table_stream
from bandscope.sources.tables import INPUT_SCHEMAS, read_table, table_path

__all__ = [
    "INPUT_SCHEMAS",
    "allowed_regions",
    "read_csv_tree",
    "read_geojson_regions",
    "read_table",
    "read_table_stream",
    "shapes",
    "table_path",
]
