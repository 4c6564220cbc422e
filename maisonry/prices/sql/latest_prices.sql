-- The newest whole-year price of each commune and type.
SELECT code_insee, nom, departement, region, population, latitude, longitude,
       type_bien, annee, prix_m2_median, prix_m2_moyen, nb_transactions
FROM prix_immobilier JOIN communes USING (code_insee)
WHERE trimestre IS NULL
WINDOW newest_first AS (PARTITION BY code_insee, type_bien ORDER BY annee DESC, loaded_at DESC NULLS LAST, id DESC)
QUALIFY row_number() OVER newest_first = 1
