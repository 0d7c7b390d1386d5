"""Reading the training tables and score logs."""

from modelyard.sources.tables import (
    TABLE_SCHEMAS,
    SchemaMismatch,
    class_labels,
    read_table,
    select_features,
    table_path,
    table_shape,
)

__all__ = [
    "TABLE_SCHEMAS",
    "SchemaMismatch",
    "class_labels",
    "read_table",
    "select_features",
    "table_path",
    "table_shape",
]
