"""Batch jobs that read landed files and maintain tables."""
