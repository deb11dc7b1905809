"""Readers for the catalogue and search-side tables, and the shared file store."""
