"""Source schemas and readers."""

from ferry.sources.readers import (
    CHANGE_FETCH_SIZE, SchemaMismatch, SourceFolder, SourceSpec, check_schema, extract_scan,
    read_change_stream, read_declared,
)
from ferry.sources.schemas import DECLARED

__all__ = [
    "CHANGE_FETCH_SIZE", "DECLARED", "SchemaMismatch", "SourceFolder", "SourceSpec",
    "check_schema", "extract_scan", "read_change_stream", "read_declared",
]
