"""Readers for Parquet tables, CSV exports and XLSX workbooks."""
