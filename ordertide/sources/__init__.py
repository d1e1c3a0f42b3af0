"""Readers and writers for files, workbooks, relational databases and versioned tables."""
