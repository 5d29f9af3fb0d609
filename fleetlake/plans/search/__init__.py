"""Embedding ingestion, search, recommendations and analysis."""
