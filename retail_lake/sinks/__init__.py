"""Table and file sinks."""

from retail_lake.sinks.tables import Lake

__all__ = ["Lake"]
