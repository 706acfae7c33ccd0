"""Streaming jobs over landed forecast responses."""
