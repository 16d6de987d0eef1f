"""Readers for the web-analytics export tables."""

from storelens.sources.export import (
    EXPORT_SCHEMAS,
    SchemaMismatch,
    read_table,
    table_path,
)
