"""Data quality and load audits covering missing data, revisions and failures."""
