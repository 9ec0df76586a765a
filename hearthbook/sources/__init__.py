"""Readers and writers for input tables, downloaded files and job outputs."""
