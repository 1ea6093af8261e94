"""Mutable tables with time travel, backed by Parquet directories and a version history."""

from farelake.tables.history import Batch, Effect, Version
from farelake.tables.named import NamedTable
from farelake.tables.versioned import VersionedTable

__all__ = ["Batch", "Effect", "NamedTable", "Version", "VersionedTable"]
