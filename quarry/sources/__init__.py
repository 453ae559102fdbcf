"""Readers and writers: delimited text, JSON, positional JSON exports, text lines with their file
position, paged HTTP APIs, per-request HTTP fetches, and the matching sinks."""

from quarry.sources.files import (from_records, read_csv, read_csv_checked, read_json, read_lines,
                                  read_positional, sql, unwrap_envelope)
from quarry.sources.sinks import write_csv, write_json, write_lines, write_nested_json

__all__ = ["from_records", "read_csv", "read_csv_checked", "read_json", "read_lines", "read_positional", "sql",
           "unwrap_envelope", "write_csv", "write_json", "write_lines", "write_nested_json"]
