"""Typed readers and writers: landing files, warehouse tables, snapshots and SQL views."""

from strongroom.sources.files import SchemaMismatch, read_landing, read_table
from strongroom.sources.warehouse import Warehouse

__all__ = ["SchemaMismatch", "Warehouse", "read_landing", "read_table"]
