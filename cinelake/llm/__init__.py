"""Operators that turn a document collection into training data: filtering, deduplication, packing and storage."""
