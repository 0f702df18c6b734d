"""Readers: Parquet tables by name, and delimited or plain-text files."""

from quarry.sources.files import (
    csv_delimited_scan,
    csv_header_scan,
    csv_headerless_scan,
    glob_scan,
    text_line_scan,
    typed_pair_scan,
)
from quarry.sources.tables import read_table

__all__ = [
    "csv_delimited_scan",
    "csv_header_scan",
    "csv_headerless_scan",
    "glob_scan",
    "read_table",
    "text_line_scan",
    "typed_pair_scan",
]
