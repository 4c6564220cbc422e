-- Each publisher's rate per term and month.
SELECT source, duree_ans, date_trunc('month', date_obs)::DATE AS mois, $mean_rate AS taux
FROM taux_nationaux
GROUP BY ALL
