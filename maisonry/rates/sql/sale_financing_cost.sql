-- The monthly payment on each sale at the last twenty-year market rate known on its day.
WITH market AS (
    SELECT date_obs AS rate_date, avg(taux_moyen) AS taux FROM taux_nationaux WHERE duree_ans = 20 GROUP BY ALL
)
SELECT line_id, valeur, rate_date, taux, valeur / $twenty_year_annuity AS monthly_payment
FROM $valid_sales ASOF LEFT JOIN market ON date_mutation >= rate_date
