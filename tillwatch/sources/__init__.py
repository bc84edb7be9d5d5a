"""Readers and writers for Parquet inputs, CSV extracts, store uploads, warehouse tables and JSON."""
