"""Table storage: history (append), replace (overwrite) and partitioned tables."""

from countylake.sinks.lake import Lake, SchemaMismatch

__all__ = ["Lake", "SchemaMismatch"]
