"""Readers, schemas and parsers for the input tables and streams."""
