-- Stored yearly medians against those of today's register.
WITH fresh AS (
    SELECT code_insee, annee, type_bien, median(prix_m2) AS fresh_median, count(*) AS fresh_count
    FROM $valid_sales
    GROUP BY ALL
    HAVING count(*) >= 3
)
SELECT code_insee, annee, type_bien, prix_m2_median AS stored_median, fresh_median, fresh_count,
       fresh_median / stored_median AS ratio,
       CASE WHEN ratio IS NOT NULL THEN 'both' WHEN fresh_count IS NULL THEN 'stored_only'
            ELSE 'fresh_only' END AS status
FROM $current_prices FULL JOIN fresh USING (code_insee, annee, type_bien)
