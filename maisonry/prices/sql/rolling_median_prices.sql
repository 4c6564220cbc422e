-- Each commune's median over the trailing twelve months.
WITH sales AS $valid_sales,
spans AS (SELECT code_insee, type_bien, prix_m2, (mois + to_months(unnest(range(12))))::DATE AS mois FROM sales)
SELECT code_insee, type_bien, mois, count(*) AS nb_transactions, median(prix_m2) AS prix_m2_median
FROM spans
WHERE mois <= (SELECT max(mois) FROM sales)
GROUP BY ALL
HAVING count(*) >= 3
