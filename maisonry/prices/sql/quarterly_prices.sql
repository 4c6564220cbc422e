-- Mean and median price per commune, calendar quarter and type.
SELECT code_insee, year(mois)::SMALLINT AS annee, quarter(mois)::SMALLINT AS trimestre, type_bien,
       unnest($price_figures)
FROM $valid_sales
WHERE mois IS NOT NULL
GROUP BY code_insee, year(mois), quarter(mois), type_bien
HAVING count(*) >= 3
