"""Commune reference data, lookups and comparisons between neighbouring markets."""
