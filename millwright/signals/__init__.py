"""Time-series analysis of each machine's sensor channels."""
