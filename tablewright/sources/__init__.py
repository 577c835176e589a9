"""Loaders and exports: rows, Parquet, CSV, delimited text, JDBC."""
