-- Each publisher's monthly rates by term; a curve is inverted unless it is in ascending order.
SELECT source, mois,
       max(taux) FILTER (duree_ans = 10) AS taux_10, max(taux) FILTER (duree_ans = 15) AS taux_15,
       max(taux) FILTER (duree_ans = 20) AS taux_20, max(taux) FILTER (duree_ans = 25) AS taux_25,
       taux_25 - taux_15 AS slope, list(taux ORDER BY duree_ans) <> list(taux ORDER BY taux) AS inverted
FROM $monthly_rates
WHERE duree_ans IN (10, 15, 20, 25)
GROUP BY source, mois
