"""Readers for the four inputs, with declared schemas where the layout is known."""

from marquee.sources.schemas import (
    CATALOG_COLUMNS,
    CATALOG_TEXT_SCHEMA,
    DOCS_SCHEMA,
    MANIFEST_COLUMNS,
    RATINGS_SCHEMA,
)
from marquee.sources.files import (
    read_csv_inferred,
    read_csv_text,
    read_json_records,
    read_table,
)

__all__ = [
    "CATALOG_COLUMNS",
    "CATALOG_TEXT_SCHEMA",
    "DOCS_SCHEMA",
    "MANIFEST_COLUMNS",
    "RATINGS_SCHEMA",
    "read_csv_inferred",
    "read_csv_text",
    "read_json_records",
    "read_table",
]
