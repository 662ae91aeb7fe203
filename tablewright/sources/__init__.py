"""Readers for Parquet tables, text and delimited files, and mixed-encoding folders."""
