"""Readers for the warehouse inputs: Parquet tables, JSON lines and JDBC."""
