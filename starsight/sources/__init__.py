"""Readers for the star-schema tables and the raw landing files."""

from starsight.sources.tables import StarTables, read_star, read_table

__all__ = ["StarTables", "read_star", "read_table"]
