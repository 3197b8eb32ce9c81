"""Input table schemas and readers for directories, catalogs and streams."""

from mainbank.sources.schemas import SchemaError
from mainbank.sources.tables import Sources

__all__ = ["SchemaError", "Sources"]
