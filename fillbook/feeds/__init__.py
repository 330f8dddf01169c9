"""Validate raw venue responses and parse them into records."""
