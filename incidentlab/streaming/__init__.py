"""Structured Streaming jobs over the incident feed and the revision stream."""
