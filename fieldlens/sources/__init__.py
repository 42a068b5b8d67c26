"""Readers and writers: Parquet tables, CSV, workbooks, JDBC, the catalog and job output."""
