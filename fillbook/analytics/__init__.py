"""Exact and approximate reports over the trading history."""
