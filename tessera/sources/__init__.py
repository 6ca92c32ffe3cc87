"""Readers and writers: explicit-schema input tables, landed JSON batches,
text dumps, CSV and relational tables, and catalog helpers."""
