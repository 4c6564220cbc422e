-- Each commune's current price against its neighbours'.
WITH prices AS (SELECT * FROM $current_prices SEMI JOIN $located_communes USING (code_insee)),
around AS (
    SELECT n.other AS code_insee, annee, type_bien, count(*) AS n, avg(prix_m2_median) AS neighbour_mean,
           first(p.code_insee ORDER BY prix_m2_median, p.code_insee) AS cheapest_code
    FROM prices p JOIN $neighbouring_communes n USING (code_insee)
    GROUP BY ALL
)
SELECT prices.*, coalesce(n, 0) AS n_neighbours, neighbour_mean, prix_m2_median / neighbour_mean AS ratio, cheapest_code
FROM prices LEFT JOIN around USING (code_insee, annee, type_bien)
