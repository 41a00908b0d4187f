"""Raw sources: declared schemas, readers, CSV sheet imports and the warehouse sink."""

from ledgerloom.sources.readers import Sources, SourceSchemaError, conform, read_source, source_path
from ledgerloom.sources.schemas import SCHEMAS, SOURCE_NAMES

__all__ = ["SCHEMAS", "SOURCE_NAMES", "SourceSchemaError", "Sources", "conform", "read_source", "source_path"]
