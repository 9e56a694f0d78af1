"""Raw table schemas, readers and table storage."""

from larder.sources.raw import RAW_TABLES, RawTables, read_raw, read_source
from larder.sources.schemas import RAW_SCHEMAS

__all__ = ["RAW_SCHEMAS", "RAW_TABLES", "RawTables", "read_raw", "read_source"]
