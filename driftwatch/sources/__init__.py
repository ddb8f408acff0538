"""Readers and writers: typed table scans, the table store, landed files, CSV and JDBC."""
