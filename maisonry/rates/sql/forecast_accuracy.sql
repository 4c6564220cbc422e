-- The errors of the stored forecasts, by model, term and months ahead.
WITH actuals AS (
    SELECT duree_ans, last_day(date_obs) AS month_end, $mean_rate AS actual FROM taux_nationaux GROUP BY ALL
)
SELECT modele, f.duree_ans, date_diff('month', run_date, date_prediction)::INTEGER AS horizon, count(*) AS n_forecasts,
       avg(taux_predit - actual) AS bias, avg(abs(taux_predit - actual)) AS mae,
       sqrt(avg((taux_predit - actual) ** 2)) AS rmse,
       avg((actual BETWEEN taux_lower AND taux_upper)::INTEGER) FILTER (taux_lower + taux_upper IS NOT NULL) AS coverage
FROM predictions_taux f JOIN actuals a ON a.duree_ans = f.duree_ans AND month_end = last_day(date_prediction)
GROUP BY ALL
