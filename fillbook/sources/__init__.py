"""Schemas and readers for stored tables and landing zone files."""
