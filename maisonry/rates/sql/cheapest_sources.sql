-- The three cheapest publishers per month and term.
SELECT mois, duree_ans, row_number() OVER (market ORDER BY taux, source)::INTEGER AS place, source, taux,
       count(*) OVER market AS n_sources, (median(taux::DOUBLE) OVER market)::DECIMAL(6, 4) AS market_median,
       market_median - taux AS saving
FROM $monthly_rates
WHERE NOT ends_with(source, '_manual')
WINDOW market AS (PARTITION BY mois, duree_ans)
QUALIFY place <= 3
