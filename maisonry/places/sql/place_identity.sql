-- Each commune of the register as its first line names it.
SELECT code_insee, coalesce(nom_commune, code_insee) AS nom, coalesce(code_departement, '') AS departement
FROM $register_lines
WHERE code_insee IS NOT NULL
QUALIFY line_id = min(line_id) OVER (PARTITION BY code_insee)
