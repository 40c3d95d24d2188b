"""Table scans, declared schemas, and file sinks."""

from tierwise.sources.schemas import LEAD_FACT_COLUMNS, LEAD_FACT_SCHEMA, SOURCE_SCHEMAS
from tierwise.sources.tables import (SchemaError, Sources, conform, load_sources, read_table,
                                     require_columns, sources_from_frames)

__all__ = ["LEAD_FACT_COLUMNS", "LEAD_FACT_SCHEMA", "SOURCE_SCHEMAS", "SchemaError", "Sources",
           "conform", "load_sources", "read_table", "require_columns", "sources_from_frames"]
