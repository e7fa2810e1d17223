"""Readers and writers for input tables, relational sources, file formats and stored tables."""
