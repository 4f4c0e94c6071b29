"""Readers for the typed tables and the raw delimited files, and the sinks."""
