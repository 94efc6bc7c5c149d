"""Machine learning models for place name matching, voting profile clustering and runoff analysis."""
