"""Readers of the raw service tables, of text-file folders and of JDBC tables."""
