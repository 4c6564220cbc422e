-- Sales per 500-euro band, with the share at or below it.
WITH sales AS (
    SELECT departement, annee, type_bien, floor(prix_m2)::INTEGER // 500 * 500 AS band_start,
           cume_dist() OVER (PARTITION BY departement, annee, type_bien ORDER BY band_start) AS share
    FROM $valid_sales
)
SELECT departement, annee, type_bien, band_start, count(*) AS nb_transactions, max(share) AS cumulative_share
FROM sales
GROUP BY ALL
