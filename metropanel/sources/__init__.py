"""Readers for source files and stored tables, with the cleaning rules for each input type."""
