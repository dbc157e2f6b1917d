"""Declared schemas and readers of the nine raw input tables."""

from attribly.sources.schemas import SCHEMAS, TABLES
from attribly.sources.loader import Sources, load_sources, read_table, source_row_counts

__all__ = ["SCHEMAS", "TABLES", "Sources", "load_sources", "read_table", "source_row_counts"]
