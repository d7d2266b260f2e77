"""Query plan helpers for large jobs: checkpointing, size-checked broadcasts and skew-safe ranking."""
