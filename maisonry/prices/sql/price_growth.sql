-- Each current price against the year before and against the first year.
WITH prices AS $current_prices
SELECT p.code_insee, p.type_bien, p.annee, p.prix_m2_median, b.prix_m2_median AS previous_median,
       p.prix_m2_median::DOUBLE / b.prix_m2_median AS yearly_ratio,
       min(p.annee) OVER series AS base_annee,
       100 * p.prix_m2_median::DOUBLE / arg_min(p.prix_m2_median, p.annee) OVER series AS price_index
FROM prices p
LEFT JOIN prices b ON (b.code_insee, b.type_bien, b.annee + 1) = (p.code_insee, p.type_bien, p.annee)
WINDOW series AS (PARTITION BY p.code_insee, p.type_bien)
