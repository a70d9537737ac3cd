"""Sources and sinks: raw table readers, CSV exports and the versioned store."""

from churnlens.sources.csv import read_csv_export
from churnlens.sources.raw import KEY_COLUMNS, SCHEMAS, TABLE_NAMES, read_table, read_tables
from churnlens.sources.store import (
    output_dir,
    publish_and_read,
    publish_table,
    read_latest,
    reliable_checkpoint,
    save_model,
    shared_dir,
)

__all__ = [
    "KEY_COLUMNS",
    "SCHEMAS",
    "TABLE_NAMES",
    "output_dir",
    "publish_and_read",
    "publish_table",
    "read_csv_export",
    "read_latest",
    "read_table",
    "read_tables",
    "reliable_checkpoint",
    "save_model",
    "shared_dir",
]
