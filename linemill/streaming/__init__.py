"""Streaming jobs that process arriving files exactly once, without dropping late data."""
