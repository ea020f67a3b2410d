"""Reusable table operators over the typed catalogue DataFrames."""
