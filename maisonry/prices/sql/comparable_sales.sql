-- Each sale against the five nearest of the year before, by trying every candidate.
WITH sales AS (SELECT * FROM $valid_sales WHERE located),
nearest AS (
    SELECT a.line_id, a.prix_m2, b.prix_m2 AS comparable, $great_circle_km AS distance_km
    FROM sales a JOIN sales b ON a.code_insee = b.code_insee AND a.type_bien = b.type_bien AND a.annee = b.annee + 1
    QUALIFY row_number() OVER (PARTITION BY a.line_id ORDER BY round(distance_km, 9), b.line_id) <= 5
)
SELECT line_id, prix_m2, count(*)::INTEGER AS n_comparables, median(comparable) AS comparable_prix_m2,
       max(distance_km) AS farthest_km
FROM nearest
GROUP BY ALL
