"""Incremental jobs. Each run processes the data that has landed since the previous run, then stops.

Watermarks are not used: sources revise past months and deliver records years late, and late data must not be dropped.
"""
