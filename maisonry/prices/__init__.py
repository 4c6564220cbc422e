"""Prices per square metre derived from the sales register: cleaning, statistics, indices and models."""
