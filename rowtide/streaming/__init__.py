"""Streaming queries and the tables they update incrementally."""
