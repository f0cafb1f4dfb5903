"""Structured Streaming versions of the extraction, registry and statistics jobs."""
