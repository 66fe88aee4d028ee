"""Readers and parsers of stored tables and landed pages."""
