-- Following the downloads ends in the same table as loading them at once.
SELECT * FROM $load_yields
