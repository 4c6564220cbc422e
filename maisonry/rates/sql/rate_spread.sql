-- The market rate per date and term, with its spread over each distinct yield of the month.
SELECT r.date_obs, duree_ans, $mean_rate AS taux_moyen, min(taux_min) AS taux_min, max(taux_max) AS taux_max,
       valeur AS oat_10ans,
       (round(sum(((taux_moyen - valeur) * 1000)::BIGINT) / count(*)) / 1000)::DECIMAL(7, 3) AS spread_oat
FROM taux_nationaux r LEFT JOIN oat_historique y ON last_day(r.date_obs) = last_day(y.date_obs)
GROUP BY ALL
