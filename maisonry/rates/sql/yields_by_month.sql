-- The mean stored bond yield per month, in full and to three decimals.
SELECT date_trunc('month', date_obs)::DATE AS mois, avg(valeur) AS oat,
       (round(sum((valeur * 1000)::BIGINT) / count(*)) / 1000)::DECIMAL(6, 3) AS quoted
FROM oat_historique
GROUP BY ALL
