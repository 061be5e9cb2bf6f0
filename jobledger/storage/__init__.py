"""Parquet tables with atomic commits, organized into warehouse layers."""

from jobledger.storage.table import Part, Table
from jobledger.storage.warehouse import Warehouse

__all__ = ["Part", "Table", "Warehouse"]
