"""Reusable DataFrame operators: windows, surrogate keys, joins, quality checks, sketches."""
