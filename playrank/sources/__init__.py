"""Readers and writers: tables, JSON payloads, delimited text, JDBC, snapshots."""
