"""Readers for Parquet tables, listing pages, trip files, SQL dumps and databases."""
