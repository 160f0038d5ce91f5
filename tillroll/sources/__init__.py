"""Readers for the typed tables and parsers for the raw pipe-delimited extracts."""
