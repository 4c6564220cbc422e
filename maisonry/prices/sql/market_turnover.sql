-- Yearly sales per thousand inhabitants, by department and size of commune.
WITH inhabited AS (
    SELECT code_insee, departement, population,
           CASE WHEN population < 2000 THEN 'village' WHEN population < 20000 THEN 'town' ELSE 'city' END AS size_band
    FROM communes
    WHERE population > 0
),
sales AS (SELECT i.departement, size_band, annee, prix_m2 FROM $valid_sales JOIN inhabited i USING (code_insee)),
grid AS (
    SELECT departement, size_band, unnest((SELECT list(DISTINCT annee) FROM sales)) AS annee,
           sum(population)::BIGINT AS population
    FROM inhabited
    GROUP BY departement, size_band
)
SELECT g.*, count(prix_m2) AS nb_transactions, 1000 * count(prix_m2) / any_value(population) AS sales_per_1000,
       median(prix_m2) AS prix_m2_median
FROM grid g
LEFT JOIN sales s
       ON s.departement IS NOT DISTINCT FROM g.departement AND s.size_band = g.size_band AND s.annee = g.annee
GROUP BY ALL
