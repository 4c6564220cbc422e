-- Each series regressed on the bond yield of the month before.
SELECT source, duree_ans, count(*) AS n_months, regr_intercept(taux, quoted) AS margin,
       regr_slope(taux, quoted) AS pass_through, CASE WHEN count(DISTINCT taux) > 1 THEN regr_r2(taux, quoted) END AS r2
FROM $monthly_rates r JOIN $yields_by_month y ON r.mois = y.mois + INTERVAL 1 MONTH
GROUP BY ALL
HAVING count(*) >= 12 AND count(DISTINCT quoted) > 1
