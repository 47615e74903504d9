"""Sources and sinks: Parquet tables, text and CSV readers, catalog table writers."""

from quarry.sources.files import (
    MissingColumnsError,
    read_table,
    require_columns,
    scan_csv_declared,
    scan_csv_inferred,
    scan_csv_text,
    scan_text,
    table_path,
)
from quarry.sources.tables import (
    append_table,
    count_rows,
    ensure_database,
    overwrite_table,
    qualified,
    replace_table,
    table_count,
    write_partitioned,
)

__all__ = [
    "MissingColumnsError",
    "append_table",
    "count_rows",
    "ensure_database",
    "overwrite_table",
    "qualified",
    "read_table",
    "replace_table",
    "require_columns",
    "scan_csv_declared",
    "scan_csv_inferred",
    "scan_csv_text",
    "scan_text",
    "table_count",
    "table_path",
    "write_partitioned",
]
