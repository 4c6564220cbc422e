-- The typical commune price per department, from the register.
SELECT departement, region, type_bien, annee, unnest($department_figures)
FROM $price_stats JOIN communes USING (code_insee)
GROUP BY departement, region, type_bien, annee
