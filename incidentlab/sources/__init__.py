"""Readers and writers for incident tables, CSV extracts and the raw feed."""
