-- The typical commune price per department, from the stored prices.
SELECT departement, region, type_bien, annee, unnest($department_figures)
FROM $annual_prices
WHERE prix_m2_median IS NOT NULL
GROUP BY departement, region, type_bien, annee
