-- The monthly market rate per term, and whether it can be forecast.
WITH months AS (
    SELECT duree_ans, date_trunc('month', date_obs)::DATE AS ds, avg(taux_moyen) AS y, count(*) AS n_rates, oat
    FROM $rates_with_yields
    GROUP BY ALL
)
SELECT *, duree_ans IN (10, 15, 20, 25) AND count(*) OVER (PARTITION BY duree_ans) >= 12 AS eligible FROM months
