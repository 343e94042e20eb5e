"""Batch jobs that load and refresh the warehouse. Each is safe to interrupt at any point and rerun."""
