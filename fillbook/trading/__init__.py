"""Core trading datasets used by the rest of the pipeline: fills, trades, positions and closed PnL."""
