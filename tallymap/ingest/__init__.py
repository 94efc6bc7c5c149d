"""Ingest source files as typed records, handling encodings, headers and malformed records."""
