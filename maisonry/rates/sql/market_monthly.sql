-- Sales, prices, the twenty-year rate and the bond yield for every month of the register.
WITH sales AS $valid_sales,
months AS (SELECT unnest(generate_series(min(mois), max(mois), INTERVAL 1 MONTH))::DATE AS mois FROM sales),
sold AS (
    SELECT mois, count(prix_m2) AS nb_transactions, median(prix_m2) AS prix_m2_median
    FROM months LEFT JOIN sales USING (mois)
    GROUP BY ALL
),
market AS (
    SELECT date_trunc('month', date_obs)::DATE AS mois, avg(taux_moyen) AS taux_20
    FROM taux_nationaux
    WHERE duree_ans = 20
    GROUP BY ALL
)
SELECT sold.*, nb_transactions / nullif(lag(nb_transactions, 12) OVER (ORDER BY mois), 0) AS volume_ratio, taux_20, oat
FROM sold LEFT JOIN market USING (mois) LEFT JOIN $yields_by_month USING (mois)
