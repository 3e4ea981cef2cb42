"""Structured Streaming jobs for the change feed and reviews."""
