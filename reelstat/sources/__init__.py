"""Readers for the typed catalogue tables and the raw delivered TSV lines."""
