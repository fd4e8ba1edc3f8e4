"""Structured Streaming forms of the order service."""
