"""Table sources and sinks: Parquet survey tables, delimited text, stored tables."""

from surveyframe.sources.files import (
    extract_columns,
    extract_columns_long,
    scan_delimited,
    select_matching,
    sink_delimited,
)
from surveyframe.sources.stored import materialize_once, store_table, stored_table
from surveyframe.sources.tables import (
    BUILDING_REPLICATES,
    HOUSEHOLD_REPLICATES,
    SCHEMAS,
    numbered_columns,
    read_table,
    register_views,
    require_replicates,
    table_path,
)

__all__ = [
    "BUILDING_REPLICATES",
    "HOUSEHOLD_REPLICATES",
    "SCHEMAS",
    "extract_columns",
    "extract_columns_long",
    "materialize_once",
    "numbered_columns",
    "read_table",
    "register_views",
    "require_replicates",
    "scan_delimited",
    "select_matching",
    "sink_delimited",
    "store_table",
    "stored_table",
    "table_path",
]
