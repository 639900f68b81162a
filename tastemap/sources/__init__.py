"""Declared source schemas, readers, ingestion and table sinks."""

from tastemap.sources.tables import (LINK_TABLES, SOURCE_SCHEMAS, SourceTables, check_schema,
                                     read_embeddings, read_source, table_path)

__all__ = ["LINK_TABLES", "SOURCE_SCHEMAS", "SourceTables", "check_schema", "read_embeddings",
           "read_source", "table_path"]
