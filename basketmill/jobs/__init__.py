"""Batch jobs that read from and write to storage paths. Called by the CLI."""
