"""Readers for tables, CSV and JSON files, text of unknown encoding and SQL databases."""
