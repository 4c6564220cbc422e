-- The register lines that are believable residential sales.
SELECT *
FROM $register_lines
WHERE code_insee IS NOT NULL AND nature_mutation = 'Vente' AND type_bien IS NOT NULL
  AND surface BETWEEN 9 AND 1000 AND prix_m2 BETWEEN 300 AND 50000
