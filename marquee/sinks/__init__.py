"""Writers: CSV folders, text reports and an append-only table with atomic commits."""
from marquee.sinks.text import (
    report_lines,
    write_by_format,
    write_report,
    write_scalar_report,
    write_text_column,
)
from marquee.sinks.table import AppendOnlyTable

__all__ = [
    "AppendOnlyTable",
    "report_lines",
    "write_by_format",
    "write_scalar_report",
    "write_report",
    "write_text_column",
]
