"""Readers and writers for marketplace tables: Parquet, CSV, databases and materialized results."""
