"""Readers and writers: survey tables, reply documents, delimited lookup files."""
