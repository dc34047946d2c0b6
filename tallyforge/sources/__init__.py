"""Readers for raw files and Parquet tables, and writers for reports and stored tables."""
