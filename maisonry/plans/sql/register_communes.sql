-- The stored communes, and those that only the register knows.
SELECT code_insee, nom, departement, false AS is_new FROM communes
UNION ALL
SELECT *, true
FROM $place_identity ANTI JOIN communes USING (code_insee)
WHERE length(code_insee) <= 10 AND length(nom) <= 200 AND length(departement) <= 3
