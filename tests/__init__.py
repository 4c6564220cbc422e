"""Tests for the maisonry library."""
