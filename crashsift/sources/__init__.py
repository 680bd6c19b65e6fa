"""Readers and writers for tables, CSV exports, saved models and job outputs."""
