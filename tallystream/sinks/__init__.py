"""Where counts go: the Parquet cell table and a wide-column store client."""
from tallystream.sinks.store import StoreWriter, write_cells_to_store

__all__ = ["StoreWriter", "write_cells_to_store"]
