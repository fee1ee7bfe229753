"""Readers for raw tables, lookups and snapshots."""
