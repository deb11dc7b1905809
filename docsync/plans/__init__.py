"""Whole jobs: full rebuild, sync cycles and passes, restart-safe paging."""
