"""Readers and writers: delimited text, UTF-16 files, JDBC and dated snapshots."""
