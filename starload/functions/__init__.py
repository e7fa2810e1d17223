"""Shared column expressions for dates, monetary amounts, text and seeded random values."""
