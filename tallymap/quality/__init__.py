"""Data quality audits for records that a load silently drops, merges or double-counts."""
