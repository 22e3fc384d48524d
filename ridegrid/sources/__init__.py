"""Readers: trip tables, CSV files and landed CSV lines, external tables, topics."""
