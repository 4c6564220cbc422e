"""Mortgage rates: monthly series, comparisons between publishers, forecasts and financing costs."""
