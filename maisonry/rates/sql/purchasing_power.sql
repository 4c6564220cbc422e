-- The square metres that a median household can buy with 35% of its income.
WITH yearly AS (
    SELECT year(date_obs) AS rate_year, avg(taux_moyen) AS taux FROM taux_nationaux WHERE duree_ans = 20 GROUP BY ALL
)
SELECT code_insee, annee, type_bien, taux, 0.35 * revenu_median_annuel::DOUBLE / 12 * $twenty_year_annuity AS loan,
       loan / prix_m2_median AS affordable_m2
FROM $current_prices JOIN communes USING (code_insee) JOIN yearly ON rate_year = annee
WHERE revenu_median_annuel > 0
