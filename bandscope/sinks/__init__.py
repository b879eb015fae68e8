"""Writers for published tables and export payloads."""

from bandscope.sinks.exports import export_csv, export_geojson, export_report_rows
from bandscope.sinks.tables import (
    output_root,
    overwrite_partitions,
    publish,
    read_published,
    replace_partitions,
    scratch_path,
)

__all__ = [
    "export_csv",
    "export_geojson",
    "export_report_rows",
    "output_root",
    "overwrite_partitions",
    "publish",
    "read_published",
    "replace_partitions",
    "scratch_path",
]
