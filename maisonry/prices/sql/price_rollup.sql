-- Sale-level statistics per department, per region and for the country.
SELECT ['departement', 'region', NULL, 'country'][1 + grouping(c.region, c.departement)] AS geo_level,
       c.region, c.departement, annee, type_bien,
       count(*) AS nb_transactions, count(DISTINCT code_insee) AS nb_communes,
       avg(prix_m2) AS prix_m2_moyen, median(prix_m2) AS prix_m2_median
FROM $valid_sales JOIN communes c USING (code_insee)
GROUP BY annee, type_bien, ROLLUP (c.region, c.departement)
