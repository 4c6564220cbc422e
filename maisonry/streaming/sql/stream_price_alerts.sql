-- Sales under half or over double their commune's last stored median of an earlier year.
SELECT line_id, s.code_insee, s.type_bien, prix_m2, p.annee AS benchmark_annee, prix_m2_median AS benchmark_median,
       prix_m2 / prix_m2_median AS ratio
FROM $valid_sales s
ASOF JOIN $current_prices p ON s.code_insee = p.code_insee AND s.type_bien = p.type_bien AND s.annee > p.annee
WHERE ratio NOT BETWEEN 0.5 AND 2
