"""Spark jobs that load, validate, analyse and forecast monthly regional housing data."""

__version__ = "0.1.0"
