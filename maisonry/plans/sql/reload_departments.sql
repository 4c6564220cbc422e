-- The price table after reloading 2025 for three departments.
WITH chosen AS (SELECT * FROM $register_lines WHERE annee = 2025 AND departement IN ('75', '69', '13'))
SELECT * EXCLUDE (nom) FROM $merged_line_prices
