"""Readers and writers for the source tables and the job outputs."""
