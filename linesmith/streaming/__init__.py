"""Incremental jobs over arriving files, safe to stop and restart."""
