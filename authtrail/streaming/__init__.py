"""Continuous versions of the ingest, statistics, session and detection jobs."""
