"""Readers and writers for text layouts, manifests, Parquet tables and updatable stores."""
