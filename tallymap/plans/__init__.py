"""End-to-end pipelines that chain ingestion, loading, validation and publishing."""
