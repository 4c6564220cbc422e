-- Yearly commune prices for the whole register, in covered departments.
SELECT code_insee, annee, NULL::SMALLINT AS trimestre, type_bien, unnest($price_figures), 'DVF' AS source
FROM $valid_sales
WHERE departement IN $covered_departments
GROUP BY code_insee, annee, type_bien
HAVING count(*) >= 3
