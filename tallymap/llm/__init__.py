"""Prepare text corpora for language model training: extract, filter, deduplicate, score, mix and encode."""
