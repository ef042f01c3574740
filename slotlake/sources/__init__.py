"""Reading raw exports and writing warehouse tables."""

from slotlake.sources.raw import RawTables, load_raw, read_source
from slotlake.sources.schemas import DECLARED_COLUMNS, RAW_TABLES
from slotlake.sources.store import TableStore

__all__ = ["RawTables", "load_raw", "read_source", "DECLARED_COLUMNS", "RAW_TABLES", "TableStore"]
