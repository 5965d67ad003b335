"""Readers: catalog tables, text dumps and JDBC snapshots."""
