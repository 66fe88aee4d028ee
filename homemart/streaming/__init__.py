"""Structured Streaming jobs over landed pages and the audit log."""
