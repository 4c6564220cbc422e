-- Stored whole-year prices beside their commune.
SELECT code_insee, p.* EXCLUDE (code_insee, trimestre), nom, departement, region
FROM prix_immobilier p JOIN communes USING (code_insee)
WHERE trimestre IS NULL
