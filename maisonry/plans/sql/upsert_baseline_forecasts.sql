-- The stored forecasts, with six months of each term's last monthly mean merged in.
WITH months AS (
    SELECT duree_ans, date_trunc('month', date_obs) AS mois, $mean_rate AS taux
    FROM taux_nationaux
    WHERE duree_ans IN (10, 15, 20, 25)
    GROUP BY ALL
),
baseline AS (
    SELECT (max(mois) + to_months(unnest(range(1, 7))))::DATE AS date_prediction, duree_ans, 'last_value' AS modele,
           arg_max(taux, mois) AS taux_predit, NULL AS taux_lower, NULL AS taux_upper, DATE '2026-01-01' AS run_date
    FROM months
    GROUP BY duree_ans
    HAVING count(*) >= 12
)
SELECT * FROM baseline
UNION ALL BY NAME
SELECT * FROM predictions_taux ANTI JOIN baseline USING (date_prediction, duree_ans, modele)
