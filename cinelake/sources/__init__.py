"""Readers of landed tables and documents, and table sinks."""
