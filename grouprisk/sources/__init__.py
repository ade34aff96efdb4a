"""Readers and writers: raw tables, delimited text, prepared datasets, run tables."""
