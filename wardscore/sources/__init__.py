"""Readers and writers for validated Parquet inputs, CSV files and atomically updated tables."""
