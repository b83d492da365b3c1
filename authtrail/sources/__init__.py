"""Readers and writers of evidence tables, files, records and snapshots."""
