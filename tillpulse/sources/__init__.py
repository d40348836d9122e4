"""Readers and writers: typed table scans, file formats, catalog and JDBC."""
