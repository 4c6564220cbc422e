-- Mean and median price per commune, year and type.
SELECT code_insee, annee, type_bien, unnest($price_figures)
FROM $valid_sales
GROUP BY code_insee, annee, type_bien
HAVING count(*) >= 3
