"""Structured Streaming version of the bronze ingest."""
