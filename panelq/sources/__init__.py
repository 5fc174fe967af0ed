"""Reading the panel and its side tables, and writing results."""

from panelq.sources.sinks import write_json_document, write_table
from panelq.sources.tables import (
    CONTRACT,
    PANEL,
    PLANS,
    ZONES,
    read_config_rows,
    read_table,
    table_path,
)

__all__ = [
    "CONTRACT",
    "PANEL",
    "PLANS",
    "ZONES",
    "read_config_rows",
    "read_table",
    "table_path",
    "write_json_document",
    "write_table",
]
