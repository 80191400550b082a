"""Readers for the reconciliation inputs and the JSON records sink."""

from remitmatch.sources.tables import Tables, read_tables

__all__ = ["Tables", "read_tables"]
