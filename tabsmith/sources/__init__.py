"""Readers: named parquet tables, uploaded delimited files, workbook cells and saved models."""
