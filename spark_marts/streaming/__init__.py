"""Structured Streaming versions of the landing, mirroring and activity jobs."""
