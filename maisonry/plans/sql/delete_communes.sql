-- The prices left once the communes of uncovered departments are deleted.
SELECT id, code_insee, annee, trimestre, type_bien, prix_m2_median, departement
FROM prix_immobilier LEFT JOIN communes USING (code_insee)
WHERE (departement IN ('57', '67', '68', '976')) IS NOT TRUE
