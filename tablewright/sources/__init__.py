"""Readers and writers: the paged catalogue feed, delimited text, catalog tables."""
