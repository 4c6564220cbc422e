-- Each series' latest rate and the one before it.
SELECT source, duree_ans, date_obs, taux_moyen,
       lag(date_obs) OVER history AS previous_date, lag(taux_moyen) OVER history AS previous_taux,
       taux_moyen - previous_taux AS rate_change, count(*) OVER history AS n_obs
FROM taux_nationaux
WINDOW history AS (PARTITION BY source, duree_ans ORDER BY date_obs)
QUALIFY lead(date_obs) OVER history IS NULL
