"""Reading the catalog sources and writing tables."""

from shelfwise.sources.catalog import Catalog, load_catalog, read_source
from shelfwise.sources.tables import read_table, write_table

__all__ = ["Catalog", "load_catalog", "read_source", "read_table", "write_table"]
