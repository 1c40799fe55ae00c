"""Readers that parse Parquet tables, workbooks, text sheets and the XML rate feed into typed rows."""
