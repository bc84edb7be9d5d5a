"""Batch jobs that read and overwrite warehouse tables."""
