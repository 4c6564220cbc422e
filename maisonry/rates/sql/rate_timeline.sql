-- Observed and forecast rates as one series.
SELECT *
FROM (
    SELECT date_obs, duree_ans, taux_moyen, taux_min, taux_max, 'historique' FROM taux_nationaux
    UNION ALL
    SELECT * EXCLUDE (modele, run_date), 'prediction' FROM predictions_taux
) timeline (date_obs, duree_ans, valeur, valeur_lower, valeur_upper, type)
