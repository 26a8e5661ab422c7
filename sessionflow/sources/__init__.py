"""Declared schemas, readers and writers."""

from sessionflow.sources.tables import (
    SCHEMAS,
    read_csv_header,
    read_csv_positional,
    read_csv_with_arrays,
    read_json_lines,
    read_json_records,
    read_table,
    read_vectors_text,
)
from sessionflow.sources.sinks import write_csv, write_json_reports, write_lines, write_table, write_vectors_text

__all__ = [
    "SCHEMAS",
    "read_table",
    "read_csv_positional",
    "read_json_lines",
    "read_json_records",
    "read_csv_header",
    "read_csv_with_arrays",
    "read_vectors_text",
    "write_vectors_text",
    "write_table",
    "write_csv",
    "write_lines",
    "write_json_reports",
]
