"""Parquet-backed star schema: table definitions, validated atomic writes and catalog registration."""

from metropanel.warehouse.store import LoadReport, Warehouse
from metropanel.warehouse.validation import ConstraintViolation

__all__ = ["ConstraintViolation", "LoadReport", "Warehouse"]
