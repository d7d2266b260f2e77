"""Structured Streaming jobs. Batch boundaries, arrival order and restarts do not affect results."""
