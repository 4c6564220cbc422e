-- Sales beyond one and a half interquartile ranges of their commune, year and type.
WITH sales AS (
    SELECT line_id, code_insee, annee, type_bien, prix_m2,
           quantile_cont(prix_m2, 0.25) OVER market AS q1, quantile_cont(prix_m2, 0.75) OVER market AS q3
    FROM $valid_sales
    WINDOW market AS (PARTITION BY code_insee, annee, type_bien)
    QUALIFY count(*) OVER market >= 10
)
SELECT *, if(prix_m2 < q1, 'low', 'high') AS side
FROM sales
WHERE prix_m2 NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
