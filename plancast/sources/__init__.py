"""Readers and writers: raw tables, CSV exports, JDBC and the committed table store."""
